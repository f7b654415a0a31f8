"""Alerts under actions that arrive in any order, with made-up actions."""

import random

import pytest

from shoplens.operators import alerts, ingest
from shoplens.streaming import jobs, late_alerts
from tests.helpers import T0, action, msg, rows, topic_df

COLUMNS = ["doc_id", "uids", "item_ids", "events", "ts", "alert_date"]


@pytest.fixture
def paths(scratch):
    return jobs.AlertPaths(alerts=f"{scratch}/alerts", events=f"{scratch}/events", progress=f"{scratch}/progress",
                           checkpoint=f"{scratch}/checkpoint", rejects=f"{scratch}/rejects")


def claims(first, mid="d1", start=T0):
    return [msg(first + i, action(mid, f"u{i}", "coupon", start + i * 1000), arrived_ms=start + i * 1000) for i in range(3)]


def test_a_late_click_removes_alerts_and_a_late_claim_adds_them(spark, paths):
    late_alerts.late_alert_batch(topic_df(spark, claims(0) + claims(10, "d2")[:2]), 0, paths)
    assert {r.mid for r in late_alerts.read_late_alerts(spark, paths).collect()} == {"d1"}
    later = T0 + 3_600_000
    late = [msg(20, action("d1", "u9", "clickItem", T0 + 2500), arrived_ms=later), claims(10, "d2")[2],
            msg(21, action("d3", "u1", "coupon", later), arrived_ms=later)]
    for _ in range(2):  # the second time as after a restart
        late_alerts.late_alert_batch(topic_df(spark, late), 1, paths)
        found = late_alerts.read_late_alerts(spark, paths)
        # Every window of the first device that holds three claims also holds the click.
        assert {(r.mid, r.window_open) for r in found.collect()} == {("d2", False)}


def test_an_action_dated_ahead_leaves_windows_open(spark, paths):
    ahead = msg(9, action("d9", "u1", "coupon", T0 + 365 * 86_400_000), arrived_ms=T0)
    late_alerts.late_alert_batch(topic_df(spark, claims(0) + [ahead]), 0, paths)
    found = late_alerts.read_late_alerts(spark, paths, delay_ms=0).collect()
    assert found and all(r.window_open == (r.ts > T0 + 2000) for r in found)


def test_any_order_of_arrival_gives_the_alerts_of_the_batch_form(spark, paths):
    draw = random.Random(5)
    midnight = T0 + 8 * 3_600_000
    sent = [msg(i, action(f"d{draw.randrange(4)}", f"u{draw.randrange(5)}", "clickItem" if draw.random() < 0.08 else "coupon",
                          midnight + draw.randrange(-1_500_000, 1_500_000))) for i in range(160)]
    for n in range(5):
        late_alerts.late_alert_batch(topic_df(spark, sent[n * 32:(n + 1) * 32] + sent[:3]), n, paths)
    expected = alerts.coupon_alerts(ingest.event_logs(topic_df(spark, sent)))
    got = rows(late_alerts.read_late_alerts(spark, paths), *COLUMNS)
    assert got == rows(expected, *COLUMNS) and len({r[-1] for r in got}) == 2


def test_only_minutes_whose_windows_hold_an_action_are_touched(spark):
    minute = T0 // 60_000
    near = spark.createDataFrame([(mid, minute + i) for mid in ("d1", "d2") for i in range(-40, 40)], "mid string, minute bigint")
    acts = spark.createDataFrame([("d1", T0 + 1000), ("d1", T0 + 2000), ("d1", T0 - 1_800_000 - 1)], "mid string, ts bigint")
    found = alerts.touched(near, acts)
    assert rows(found, "mid", "minute") == [("d1", minute + i) for i in (*range(-30, -25), *range(0, 6))]
    assert found.columns == near.columns
