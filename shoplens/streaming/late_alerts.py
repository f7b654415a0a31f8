"""Coupon-abuse alerts that stay right however late an action arrives.

Every micro-batch stores its actions, then judges again the device-minutes whose windows
hold one of them, from all stored actions near them. A late claim can so add or change an
alert, and a late click remove one. An alert is there as soon as its actions are; whether its
window may still change is told by ``window_open``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.timefmt import MINUTE_MS, alert_doc_id, date_label
from shoplens.operators import alerts, ingest
from shoplens.schemas import ALERT_COLUMNS
from shoplens.sources import storage, versions
from shoplens.streaming import jobs

_KEYS = ["mid", "minute"]
_VERSION_SCHEMA = ("mid string, minute bigint, batch bigint, removed boolean, doc_id string, uids array<string>, "
                   "item_ids array<string>, events array<string>, ts bigint, alert_date string")


def _with_neighbours(dates: list[str]) -> list[str]:
    """The dates, and the days before and after them: windows reach over midnight."""
    days = {dt.date.fromisoformat(d).toordinal() + i for d in dates for i in (-1, 0, 1)}
    return [dt.date.fromordinal(n).isoformat() for n in sorted(days) if 1 <= n <= dt.date.max.toordinal()]


def _latest_time(spark: SparkSession, folder: str) -> int | None:
    return max((int(text) for text in storage.read_markers(spark, folder).values() if text), default=None)


def late_alert_batch(batch: DataFrame, batch_id: int, paths: jobs.AlertPaths) -> None:
    """One micro-batch: store its actions and judge again the device-minutes that they touch.

    Only the days of the batch's actions and those next to them are read. Running a batch again gives
    the same versions of the same alerts.
    """
    spark = batch.sparkSession
    rows = ingest.classify(batch, "action").persist()
    try:
        stats = jobs._batch_stats(rows, "log_date", "ts")
        if stats["rejected"]:
            jobs._set_apart(ingest.rejected_rows(rows, "action"), paths.rejects)
        if not stats["dates"]:
            return
        fresh = ingest.valid_rows(rows, "action").select(*jobs.ALERT_EVENT_COLUMNS)
        fresh.write.mode("append").partitionBy("log_date").parquet(paths.events)
        days = _with_neighbours(stats["dates"])
        stored = storage.read_table(spark, paths.events, jobs.ALERT_EVENT_SCHEMA).where(F.col("log_date").isin(days))
        versions.append(_judged(spark, fresh, stored, paths, days).withColumn("batch", F.lit(batch_id).cast("bigint")),
                        paths.alerts, "alert_date")
        # Two files take turns, so that one is whole if the job stops while it writes the other.
        latest = max(stats["max_ts"], _latest_time(spark, paths.progress) or stats["max_ts"])
        storage.write_marker(spark, f"{paths.progress}/{batch_id % 2}", str(latest))
    finally:
        rows.unpersist()


def _judged(spark: SparkSession, fresh: DataFrame, stored: DataFrame, paths: jobs.AlertPaths, days: list) -> DataFrame:
    """Alerts of the touched device-minutes, and removals where an earlier alert no longer holds."""
    judged = (alerts.coupon_alerts(alerts.near_actions(stored, fresh))
              .select("mid", F.floor(F.col("ts") / MINUTE_MS).alias("minute"), "uids", "item_ids", "events", "ts"))
    if storage.exists(spark, paths.alerts):
        before = (storage.read_table(spark, paths.alerts, _VERSION_SCHEMA).where(F.col("alert_date").isin(days))
                  .select(*_KEYS).distinct())
        judged = judged.join(before, _KEYS, "full")
    judged = alerts.touched(judged, fresh)
    at = F.coalesce("ts", F.col("minute") * MINUTE_MS)
    return judged.select("mid", "minute", F.col("ts").isNull().alias("removed"), alert_doc_id(F.col("mid"), at).alias("doc_id"),
                         "uids", "item_ids", "events", at.alias("ts"), date_label(at).alias("alert_date"))


def start_late_alerts(source: DataFrame, paths: jobs.AlertPaths, available_now: bool = False) -> StreamingQuery:
    """Start the job over an action topic stream."""
    writer = (source.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, batch_id: late_alert_batch(df, batch_id, paths)))
    return jobs._trigger(writer, available_now).start()


def read_late_alerts(spark: SparkSession, paths: jobs.AlertPaths, delay_ms: int = 60_000) -> DataFrame:
    """The alerts as they stand, with ``window_open``: an action within the allowed delay may still change them.

    The job's time is the greatest of the actions' times, none of them later than its arrival.
    """
    latest = _latest_time(spark, paths.progress)
    closed = F.lit(None if latest is None else latest - delay_ms).cast("bigint")
    return (versions.current(spark, paths.alerts, _VERSION_SCHEMA, _KEYS, ["batch"])
            .select(*ALERT_COLUMNS, (F.col("ts") > closed).alias("window_open")))
