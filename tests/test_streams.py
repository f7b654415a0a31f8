"""Continuous jobs: several micro-batches, restarts from the checkpoint and replays."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.operators import activity, alerts, ingest
from shoplens.sources import storage
from shoplens.sources.topics import topic_stream
from shoplens.streaming import jobs, pane_alerts
from tests.helpers import T0, launch, rows

DAY = 86_400_000
ARROW_TOPIC = pa.schema([("msg_offset", pa.int64()), ("msg_partition", pa.int32()),
                         ("arrived_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def _put(topic_dir: str, n: int, records) -> None:
    """Publish made-up records as the n-th file of a topic folder."""
    os.makedirs(topic_dir, exist_ok=True)
    cols = list(zip(*[(o, p, dt.datetime.fromtimestamp(a / 1000, dt.timezone.utc),
                       v if isinstance(v, str) else json.dumps(v)) for o, p, a, v in records]))
    pq.write_table(pa.table([pa.array(c, t.type) for c, t in zip(cols, ARROW_TOPIC)], schema=ARROW_TOPIC),
                   f"{topic_dir}/{n:05d}.parquet")


def _dau(spark, scratch, topic_dir):
    paths = jobs.DauPaths(table=f"{scratch}/dau", checkpoint=f"{scratch}/cp", rejects=f"{scratch}/rej",
                          hourly=f"{scratch}/hourly")
    jobs.start_dau(topic_stream(spark, topic_dir), paths, available_now=True).awaitTermination()
    return paths


def test_dau_first_batch_wins_and_restart_resumes(spark, scratch):
    topic = f"{scratch}/launch"
    nine, eight = T0 - 16 * 3_600_000 + 9 * 3_600_000 + 600_000, T0 - 16 * 3_600_000 + 8 * 3_600_000 + 300_000
    _put(topic, 0, [(0, 0, T0, launch("d1", "u1", nine)), (1, 0, T0, launch("d2", "u2", nine)),
                    (2, 0, T0, "{broken")])
    paths = _dau(spark, scratch, topic)
    _put(topic, 1, [(3, 0, T0, launch("d1", "u1", eight)), (4, 0, T0, launch("d3", "u3", eight)),
                    (3, 0, T0, launch("d1", "u1", eight))])
    paths = _dau(spark, scratch, topic)     # restart from the checkpoint: only the new file is read
    table = storage.read_table(spark, paths.table, "log_date string, mid string, log_hour string, uid string, "
                               "appid string, area string, os string, ch string, type string, vs string, ts bigint")
    assert rows(table, "log_date", "mid", "log_hour") == [
        ("2024-01-01", "d1", "09"), ("2024-01-01", "d2", "09"), ("2024-01-01", "d3", "08")]
    hourly = spark.read.schema("log_hour string, devices bigint, log_date string").parquet(paths.hourly)
    assert rows(hourly, "log_date", "log_hour", "devices") == [("2024-01-01", "08", 1), ("2024-01-01", "09", 2)]
    assert rows(jobs.read_rejects(spark, paths.rejects), "msg_offset", "reason") == [(2, "bad_json")]
    # Replaying a batch changes nothing.
    again = spark.read.parquet(f"{topic}/00001.parquet")
    jobs.dau_batch(again, paths)
    assert table.count() == 3


def test_single_batch_equals_first_launch(spark, scratch, data_root):
    src = f"{data_root}/sf0.001/launch_msgs.parquet"
    paths = _dau(spark, scratch, src)
    stored = storage.read_table(spark, paths.table, activity.first_launch(
        ingest.startup_logs(spark.read.parquet(src))).schema)
    batch = activity.first_launch(ingest.startup_logs(spark.read.parquet(src)))
    assert rows(stored, *stored.columns) == rows(batch, *stored.columns)


def _order(oid, status, amount, offset):
    return (offset, 0, T0, {"id": oid, "order_status": status, "total_amount": amount, "user_id": "1",
                            "create_time": "2024-01-02 10:01:00", "province_id": "2"})


def test_orders_redelivery_and_resend_count_once(spark, scratch):
    topic = f"{scratch}/orders"
    _put(topic, 0, [_order("1", "1001", "10.00", 0), _order("2", "1001", "5.50", 1), _order("1", "1001", "10.00", 0)])
    paths = jobs.OrderPaths(table=f"{scratch}/o", checkpoint=f"{scratch}/ocp", hourly=f"{scratch}/oh")
    jobs.start_orders(topic_stream(spark, topic), paths, available_now=True).awaitTermination()
    _put(topic, 1, [_order("1", "1002", "10.00", 7)])
    jobs.start_orders(topic_stream(spark, topic), paths, available_now=True).awaitTermination()
    table = spark.read.parquet(paths.table)
    assert rows(table, "id", "order_status") == [("1", "1002"), ("2", "1001")]
    hourly = spark.read.schema("create_hour string, sum_amount double, create_date string").parquet(paths.hourly)
    assert rows(hourly, "create_date", "create_hour", "sum_amount") == [("2024-01-02", "10", 15.5)]


def test_alert_stream_in_batches_equals_batch(spark, scratch, data_root):
    src = pq.read_table(f"{data_root}/sf0.001/action_msgs.parquet").sort_by("msg_offset")
    topic = f"{scratch}/actions"
    os.makedirs(topic)
    step = src.num_rows // 3 + 1
    paths = pane_alerts.PanePaths(alerts=f"{scratch}/alerts", checkpoint=f"{scratch}/acp", rejects=f"{scratch}/arej")

    def run():
        # A delay longer than any lateness in the data: no action misses its windows.
        for job in pane_alerts.start_pane_alerts(topic_stream(spark, topic), paths, delay_ms=3 * DAY, available_now=True):
            job.awaitTermination()
            assert job.exception() is None

    for i in range(3):  # each run restarts from the checkpoint; some records come again
        pq.write_table(src.slice(max(0, i * step - 20), step + 20).cast(ARROW_TOPIC), f"{topic}/{i:05d}.parquet")
        run()
    ahead = {"mid": "wrong clock", "ts": T0 + 3_000 * DAY}
    _put(topic, 3, [(10**9, 0, T0, ahead)])
    run()
    batch = alerts.coupon_alerts(ingest.event_logs(spark.read.parquet(f"{data_root}/sf0.001/action_msgs.parquet")))
    expected = _alert_rows(batch)
    assert len(pane_alerts.read_alerts(spark, paths).collect()) < len(expected)
    pane_alerts.closing_record(spark).write.mode("append").parquet(topic)
    run()
    run()
    assert len(expected) > 0 and _alert_rows(pane_alerts.read_alerts(spark, paths)) == expected
    rejected = {r.reason for r in spark.read.parquet(paths.rejects).collect()}
    assert "clock_ahead" in rejected and len(rejected) > 1


def test_one_busy_device_in_five_minutes(spark, scratch):
    """A made-up device with very many actions: three accounts claim coupons, and a click comes later."""
    topic = f"{scratch}/busy"
    value = F.to_json(F.struct(F.lit("kiosk").alias("mid"), (F.lit(T0) + F.col("id") % 290_000).alias("ts"),
                               F.when(F.col("id") % 1000 == 0, "coupon").otherwise("share").alias("evid"),
                               (F.col("id") / 1000 % 5).cast("int").cast("string").alias("uid")))
    spark.range(200_000).select(F.col("id").alias("msg_offset"), F.lit(0).alias("msg_partition"),
                                F.timestamp_millis(F.lit(T0)).alias("arrived_at"), value.alias("value")).write.parquet(topic)
    _put(topic, 1, [(10**9, 0, T0, {"mid": "kiosk", "uid": "1", "evid": "clickItem", "ts": T0 + 100_000})])
    pane_alerts.closing_record(spark).write.mode("append").parquet(topic)
    paths = pane_alerts.PanePaths(alerts=f"{scratch}/busy_alerts", checkpoint=f"{scratch}/bcp")
    pane_alerts.start_pane_alerts(topic_stream(spark, topic), paths, 1, available_now=True)[0].awaitTermination()
    found = {r.ts: len(r.events) for r in pane_alerts.read_alerts(spark, paths).collect()}
    # Windows that hold the click give no alert: those that end in (T0 + 100 s, T0 + 400 s].
    assert found and all(not T0 + 100_000 < ts <= T0 + 400_000 for ts in found)
    assert found[T0 + 57_000] == 57_000


def test_a_pane_is_kept_few_times_and_no_more_of_it_than_a_click(spark, scratch):
    """Made-up devices with one action each; their panes lie in windows of six minutes."""
    devices, topic = 120, f"{scratch}/quiet"
    _put(topic, 0, [(i, 0, T0, {"mid": f"d{i}", "uid": "1", "evid": "coupon", "ts": T0 + i * 3000}) for i in range(devices)])
    pane_alerts.closing_record(spark).write.mode("append").parquet(topic)
    paths = pane_alerts.PanePaths(alerts=f"{scratch}/quiet_alerts", checkpoint=f"{scratch}/qcp")
    job = pane_alerts.start_pane_alerts(topic_stream(spark, topic), paths, 1, available_now=True)[0]
    job.awaitTermination()
    kept = max(o["numRowsUpdated"] for p in job.recentProgress for o in p["stateOperators"])
    assert devices <= kept <= 3 * (devices + 1)
    acts = spark.createDataFrame([("d1", T0, 0, 0, "u1", "i1", "coupon"), ("d1", T0 + 1, 1, 0, "u2", "i1", "clickItem")],
                                 "mid string, ts bigint, msg_offset bigint, msg_partition int, uid string, itemid string, evid string")
    pane = pane_alerts.device_panes(acts, 1).first()["pane"]
    assert pane.clicked and not pane.uids and not pane.item_ids and not pane.events


def _alert_rows(df):
    return sorted((r.doc_id, r.mid, tuple(r.uids), tuple(r.item_ids), tuple(r.events), r.ts, r.alert_date)
                  for r in df.collect())


def test_first_seen_moves_back_for_late_earlier_launch(spark, scratch):
    topic = f"{scratch}/launch"
    _put(topic, 0, [(0, 0, T0, launch("d1", "u1", T0)), (1, 0, T0, launch("d1", "u1", T0 + 5))])
    table, cp = f"{scratch}/firsts", f"{scratch}/fcp"
    jobs.start_first_seen(topic_stream(spark, topic), table, cp, available_now=True).awaitTermination()
    _put(topic, 1, [(2, 0, T0, launch("d1", "u1", T0 - 2 * DAY)), (1, 0, T0, launch("d1", "u1", T0 + 5))])
    jobs.start_first_seen(topic_stream(spark, topic), table, cp, available_now=True).awaitTermination()
    got = jobs.read_first_seen(spark, table)
    assert rows(got, "mid", "first_date", "launches") == [("d1", "2023-12-30", 3)]


def test_compaction_keeps_rows_and_merges_files(spark, scratch, data_root):
    import glob

    schema = ("log_date string, mid string, log_hour string, uid string, appid string, area string, os string, "
              "ch string, type string, vs string, ts bigint")
    src = pq.read_table(f"{data_root}/sf0.001/launch_msgs.parquet").sort_by("msg_offset")
    topic = f"{scratch}/launch"
    os.makedirs(topic)
    step = src.num_rows // 3 + 1
    paths = jobs.DauPaths(table=f"{scratch}/dau", checkpoint=f"{scratch}/cp")
    for i in range(3):
        pq.write_table(src.slice(i * step, step).cast(ARROW_TOPIC), f"{topic}/{i:05d}.parquet")
        jobs.start_dau(topic_stream(spark, topic), paths, available_now=True).awaitTermination()
    before = rows(storage.read_table(spark, paths.table, schema), "log_date", "mid", "ts")
    files_before = len(glob.glob(f"{paths.table}/*/*.parquet"))
    storage.compact(spark, paths.table, schema, "log_date")
    after = storage.read_table(spark, paths.table, schema)
    assert rows(after, "log_date", "mid", "ts") == before
    assert len(glob.glob(f"{paths.table}/*/*.parquet")) < files_before
