"""The warehouse's continuous jobs.

Every job reads a topic (or the change log) as a stream and applies the batch
operators to each micro-batch inside ``foreachBatch``. Sinks are idempotent (append
only what is new, or upsert by key), so a replayed batch or a restart from the
checkpoint neither loses nor repeats rows. The default trigger is the 3-second batch
interval of the original jobs.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import activity, cdc, ingest, revenue
from shoplens.schemas import DAU_COLUMNS, ORDER_COLUMNS
from shoplens.sources import positions, storage, topics

BATCH_INTERVAL = "3 seconds"
REJECT_COLUMNS = ["topic", "msg_partition", "msg_offset", "value", "reason"]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=BATCH_INTERVAL)


def _set_apart(rejected: DataFrame, path: str | None) -> None:
    """Append rejected records; readers collapse replays by (topic, partition, offset)."""
    if path:
        rejected.write.mode("append").partitionBy("topic").parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).dropDuplicates(["topic", "msg_partition", "msg_offset"]).select(*REJECT_COLUMNS)


# --- daily active devices -------------------------------------------------------------------------

@dataclass
class DauPaths:
    table: str
    checkpoint: str
    rejects: str | None = None
    hourly: str | None = None


def _batch_stats(rows: DataFrame, date_col: str, ts_col: str | None = None):
    """One small job over a parsed micro-batch: rejects, valid dates and the latest time."""
    valid = F.col("reason").isNull()
    aggs = [F.count(F.when(~valid, 1)).alias("rejected"), F.count(F.when(valid, 1)).alias("valid"),
            F.collect_set(F.when(valid, F.col(date_col))).alias("dates")]
    if ts_col:
        # A device whose clock runs ahead must not move the job's time past the present.
        aggs.append(F.max(F.when(valid, F.least(F.col(ts_col), F.unix_millis("arrived_at")))).alias("max_ts"))
    return rows.agg(*aggs).first()


def dau_batch(batch: DataFrame, paths: DauPaths, preview_rows: int = 0) -> None:
    """One micro-batch of the DAU job: keep first launches of device-days not yet stored.

    Within the batch the earliest launch of each device-day wins; a device-day already
    in the table is never replaced. The table is the seen set, so there is one write.
    Each record is parsed once; the parsed batch serves rejects, rows and statistics.
    """
    spark = batch.sparkSession
    rows = ingest.classify(batch, "launch").persist()
    try:
        stats = _batch_stats(rows, "log_date")
        if stats["rejected"]:
            _set_apart(ingest.rejected_rows(rows, "launch"), paths.rejects)
        dates = sorted(stats["dates"])
        if not dates:
            return
        firsts = activity.first_launch(ingest.valid_rows(rows, "launch")).select(*DAU_COLUMNS)
        if preview_rows:
            _preview_new(spark, firsts, paths.table, dates, preview_rows)
        storage.append_new(spark, firsts, paths.table, ["log_date", "mid"], "log_date", values=dates)
        if paths.hourly:
            stored = storage.read_table(spark, paths.table, firsts.schema).where(F.col("log_date").isin(dates))
            storage.overwrite_partitions(activity.dau_hourly(stored).select("log_hour", "devices", "log_date"),
                                         paths.hourly, "log_date")
    finally:
        rows.unpersist()


def _preview_new(spark: SparkSession, firsts: DataFrame, table: str, dates: list, rows: int) -> None:
    fresh = firsts
    if storage.exists(spark, table):
        seen = storage.read_table(spark, table, firsts.schema).where(F.col("log_date").isin(dates))
        fresh = activity.unseen(firsts, seen)
    activity.preview(fresh, rows).show(rows, truncate=False)


def start_dau(source: DataFrame, paths: DauPaths, available_now: bool = False,
              preview_rows: int = 0) -> StreamingQuery:
    """Start the DAU job over a launch topic stream."""
    writer = (source.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, _id: dau_batch(df, paths, preview_rows)))
    return _trigger(writer, available_now).start()


def start_preview(source: DataFrame, rows: int = 10, available_now: bool = False) -> StreamingQuery:
    """Show up to ``rows`` first launches of each micro-batch's device-days; nothing is stored."""
    def each(batch: DataFrame, _id: int) -> None:
        activity.preview(activity.first_launch(ingest.startup_logs(batch, dedup=False)), rows).show(rows, False)

    return _trigger(source.writeStream.foreachBatch(each), available_now).start()


# --- orders -----------------------------------------------------------------------------------------

@dataclass
class OrderPaths:
    table: str
    checkpoint: str
    rejects: str | None = None
    hourly: str | None = None


ORDER_STORED = ORDER_COLUMNS + ["msg_offset", "msg_partition"]


def refresh_gmv_hours(spark: SparkSession, table: str, hourly: str, dates: list, schema) -> None:
    """Recompute hourly revenue of whole dates from the order table and replace them."""
    stored = storage.read_table(spark, table, schema).fillna("", ["create_date"]).where(F.col("create_date").isin(dates))
    storage.overwrite_partitions(revenue.gmv_hourly(stored).select("create_hour", "sum_amount", "create_date"),
                                 hourly, "create_date", dates)


def order_batch(batch: DataFrame, paths: OrderPaths) -> None:
    """One micro-batch of the order job: upsert orders by id, newest offset wins.

    The dates whose hourly revenue is about to change are noted before the orders are written, and
    cleared when it is up to date. If the job stops in between, the next batch refreshes them too.
    """
    spark = batch.sparkSession
    rows = ingest.classify(batch, "order").persist()
    try:
        stats = _batch_stats(rows, "create_date")
        if stats["rejected"]:
            _set_apart(ingest.rejected_rows(rows, "order"), paths.rejects)
        if not stats["dates"]:
            return
        valid = ingest.valid_rows(rows, "order").select(*ORDER_STORED)
        folder = f"{paths.hourly}_pending"
        pending = set(json.loads(storage.read_markers(spark, folder).get("dates", "[]"))) if paths.hourly else set()

        def note(dates: list) -> None:
            pending.update(dates)
            if paths.hourly:
                storage.write_marker(spark, f"{folder}/dates", json.dumps(sorted(pending)))

        storage.upsert(spark, valid, paths.table, ["id"], ["msg_offset", "msg_partition"], "create_date",
                       before_write=note)
        if paths.hourly:
            refresh_gmv_hours(spark, paths.table, paths.hourly, sorted(pending), valid.schema)
            storage.write_marker(spark, f"{folder}/dates", "[]")
    finally:
        rows.unpersist()


def start_orders(source: DataFrame, paths: OrderPaths, available_now: bool = False) -> StreamingQuery:
    writer = (source.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, _id: order_batch(df, paths)))
    return _trigger(writer, available_now).start()


# --- stored actions for coupon-abuse alerts -------------------------------------------------------------------------

@dataclass
class AlertPaths:
    alerts: str
    events: str
    progress: str
    checkpoint: str
    rejects: str | None = None


ALERT_EVENT_COLUMNS = ["mid", "ts", "msg_offset", "msg_partition", "uid", "itemid", "evid", "log_date"]
ALERT_EVENT_SCHEMA = ("mid string, ts bigint, msg_offset bigint, msg_partition int, uid string, "
                      "itemid string, evid string, log_date string")


# --- change capture ---------------------------------------------------------------------------------

def start_cdc(entries: DataFrame, out: str, checkpoint: str, database: str = "shop", table: str = "order_info",
              event: str = "INSERT", fmt: str = "parquet", available_now: bool = False,
              options: dict[str, str] | None = None, unique: bool = True) -> StreamingQuery:
    """Route inserted order rows of the change log to the order topic.

    Replayed entries are told by their ``seq``: the job keeps the positions it has taken as intervals
    (``sources.positions``), so it remembers little however long the log is. A restart neither loses nor repeats a message.
    With ``unique=False`` replayed entries give repeated messages and the job remembers nothing, for
    readers that take repeated messages as one.
    ``options`` go to the sink, such as ``kafka.bootstrap.servers`` with ``fmt="kafka"``.
    """
    def messages(rows: DataFrame) -> DataFrame:
        return cdc.after_messages(cdc.select_changes(rows, database, table, event))

    def each(batch: DataFrame, batch_id: int) -> None:
        positions.take_once(batch, batch_id, f"{checkpoint}_taken", F.lit(0), F.col("seq"), lambda fresh: topics.publish_batch(
            messages(fresh).dropDuplicates(["seq", "row_index"]), batch_id, out, fmt, options))

    writer = (entries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each) if unique
              else topics.topic_writer(messages(entries), out, checkpoint, fmt, options))
    return _trigger(writer, available_now).start()


# --- first-seen devices -------------------------------------------------------------------------------

def start_first_seen(source: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep each device's first launch date and launch count.

    Each batch stores the devices it saw, with their earliest date and number of launches; ``read_first_seen`` adds the
    batches up. Redelivered records are told by their position, so the job keeps no state per record or device.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        def store(fresh: DataFrame) -> None:
            launches = ingest.startup_logs(fresh.dropDuplicates(ingest.MSG_KEY), dedup=False)
            seen = launches.groupBy("mid").agg(F.min("log_date").alias("first_date"), F.count(F.lit(1)).alias("launches"))
            seen.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

        positions.take_once(batch, batch_id, f"{checkpoint}_taken", F.col("msg_partition"), F.col("msg_offset"), store)

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return _trigger(writer, available_now).start()


def read_first_seen(spark: SparkSession, table: str) -> DataFrame:
    """``mid, first_date, launches`` of every device."""
    schema = "mid string, first_date string, launches bigint"
    seen = storage.read_table(spark, table, schema) if storage.exists(spark, table) else spark.createDataFrame([], schema)
    return seen.groupBy("mid").agg(F.min("first_date").alias("first_date"), F.sum("launches").alias("launches"))
