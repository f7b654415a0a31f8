"""Coupon-abuse windows: hand-made cases and a brute-force model of the rule."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import alerts, ingest
from tests.helpers import action, msg, rows, topic_df

BASE = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC


def _acts(spark, specs):
    """specs: (mid, uid, evid, ts[, itemid]) tuples; made-up actions."""
    recs = [msg(i, action(*s)) for i, s in enumerate(specs)]
    return ingest.event_logs(topic_df(spark, recs))


def test_three_accounts_within_a_minute_alert(spark):
    acts = _acts(spark, [("d1", "u1", "coupon", BASE + 1000), ("d1", "u2", "coupon", BASE + 20000),
                         ("d1", "u3", "coupon", BASE + 40000, "i9")])
    found = alerts.coupon_alerts(acts).collect()
    assert len(found) > 0
    assert all(r.uids == ["u1", "u2", "u3"] and r.item_ids == ["i1", "i9"] for r in found)
    assert all(r.events == ["coupon", "coupon", "coupon"] for r in found)


def test_one_account_three_claims_no_alert(spark):
    acts = _acts(spark, [("d1", "u1", "coupon", BASE + t) for t in (1000, 2000, 3000)])
    assert alerts.coupon_alerts(acts).count() == 0


def test_click_in_window_blocks(spark):
    specs = [("d1", u, "coupon", BASE + 1000 * i) for i, u in enumerate(["u1", "u2", "u3"])]
    specs.append(("d1", "u9", "clickItem", BASE + 1500))
    acts = _acts(spark, specs)
    windows = alerts.alerting_windows(acts)
    # Every alerting window must exclude the click, i.e. start after it.
    assert all(r.win_end - 300_000 > BASE + 1500 for r in windows.collect())


def test_window_is_half_open(spark):
    acts = _acts(spark, [("d1", "u1", "coupon", BASE), ("d1", "u2", "coupon", BASE + 100_000),
                         ("d1", "u3", "coupon", BASE + 300_000)])
    assert alerts.alerting_windows(acts).count() == 0


def test_devices_do_not_share_evidence(spark):
    acts = _acts(spark, [("A", "u1", "coupon", BASE), ("A", "u2", "coupon", BASE + 1),
                         ("B", "u3", "coupon", BASE + 2), ("B", "u4", "coupon", BASE + 3)])
    assert alerts.alerting_windows(acts).count() == 0
    acts = _acts(spark, [("A", "u0", "clickItem", BASE), ("B", "u1", "coupon", BASE + 1),
                         ("B", "u2", "coupon", BASE + 2), ("B", "u3", "coupon", BASE + 3)])
    found = alerts.coupon_alerts(acts).collect()
    assert found and {r.mid for r in found} == {"B"}
    assert all(r.events == ["coupon"] * 3 for r in found)


def test_null_account_does_not_count(spark):
    acts = _acts(spark, [("d1", "u1", "coupon", BASE), ("d1", "u2", "coupon", BASE + 1),
                         ("d1", None, "coupon", BASE + 2)])
    assert alerts.alerting_windows(acts).count() == 0


def test_case_of_action_matters(spark):
    acts = _acts(spark, [("d1", "u1", "coupon", BASE), ("d1", "u2", "Coupon", BASE + 1),
                         ("d1", "u3", "coupon", BASE + 2)])
    assert alerts.alerting_windows(acts).count() == 0


def test_last_window_of_minute_wins_and_midnight_splits_dates(spark):
    day2 = BASE + 86_400_000
    acts = _acts(spark, [("d1", "u1", "coupon", day2 - 30_000), ("d1", "u2", "coupon", day2 - 20_000),
                         ("d1", "u3", "coupon", day2 - 10_000)])
    found = alerts.coupon_alerts(acts).collect()
    # The alerting windows run from the one just after the third claim to the last one
    # still holding the first claim.
    last_with_first = (day2 - 30_000) + 3000 + 300_000 - 3000
    for r in found:
        minute = r.ts // 60_000
        assert r.doc_id == f"d1{minute}"
        assert r.ts == min((minute + 1) * 60_000 - 3000, last_with_first)
    assert {r.alert_date for r in found} == {"2024-01-01", "2024-01-02"}


# --- brute force ---------------------------------------------------------------------------------------

def brute_windows(specs, length=300_000, slide=3000):
    out = {}
    for mid in {s[0] for s in specs}:
        mine = [s for s in specs if s[0] == mid]
        ends = set()
        for s in mine:
            first = s[3] - s[3] % slide + slide
            ends.update(first + k * slide for k in range(length // slide))
        for w in ends:
            inside = sorted([s for s in mine if w - length <= s[3] < w], key=lambda s: (s[3], s[5]))
            uids = sorted({s[1] for s in inside if s[2] == "coupon" and s[1] is not None})
            items = sorted({s[4] for s in inside if s[2] == "coupon" and s[4] is not None})
            clicked = any(s[2] == "clickItem" for s in inside)
            out[(mid, w)] = (tuple(uids), tuple(items), tuple(s[2] for s in inside if s[2] is not None), clicked)
    return out


spec_st = st.lists(
    st.tuples(st.sampled_from(["d1", "d2"]), st.sampled_from(["u1", "u2", "u3", "u4", None]),
              st.sampled_from(["coupon", "coupon", "clickItem", "addCart", None]),
              st.integers(min_value=0, max_value=900_000), st.sampled_from(["i1", "i2", None])),
    min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(spec_st, st.sampled_from([300_000, 600_000, 3_600_000]))
def test_segments_match_brute_force(spark, raw, bucket):
    # Times straddle bucket edges on purpose: BASE plus up to 15 minutes, shifted near an hour edge.
    specs = [(m, u, e, BASE + 3_300_000 + t, i, n) for n, (m, u, e, t, i) in enumerate(raw)]
    acts = ingest.event_logs(topic_df(spark, [msg(s[5], action(s[0], s[1], s[2], s[3], s[4])) for s in specs]))
    got = {(r.mid, r.win_end): (tuple(r.uids), tuple(r.item_ids), tuple(r.events), r.clicked)
           for r in alerts.device_evidence(acts, bucket_ms=bucket).collect()}
    assert got == brute_windows(specs)


def test_one_busy_device_costs_one_row_of_evidence_a_slide(spark):
    """A made-up device with 60,000 actions within five minutes, none of them a click."""
    n = 60_000
    acts = spark.range(n).selectExpr("'kiosk' mid", f"{BASE} + id * 5 ts", "id msg_offset", "0 msg_partition", "string(id % 4) uid",
                                     "'i1' itemid", "if(id % 100 < 4, 'coupon', 'share') evid")
    windows = alerts.device_evidence(acts).selectExpr("win_end", "size(events) n", "n_uids").collect()
    assert len(windows) == 199 and max(r.n for r in windows) == n
    assert all(r.n == min(r.win_end - BASE, BASE + 600_000 - r.win_end) // 5 and r.n_uids == 4 for r in windows)
    assert alerts.coupon_alerts(acts).count() == 10


def test_minute_slide_windows_are_alerting_at_three_seconds(spark, data_root):
    from shoplens.plans import common

    acts = common.actions(spark, f"{data_root}/sf0.01")
    coarse = alerts.coupon_alerts(acts, slide_ms=60_000).select("mid", "ts")
    fine = alerts.alerting_windows(acts).select("mid", rows_ts := "win_end").withColumnRenamed(rows_ts, "ts")
    assert coarse.join(fine, ["mid", "ts"], "left_anti").count() == 0
