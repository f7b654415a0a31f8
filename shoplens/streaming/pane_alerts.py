"""Coupon-abuse alerts from Spark's own windowed state.

Actions are summed up once, per device and *pane*: as long as windows slide. When a pane is closed, it goes to
the blocks of three minutes whose windows hold it, two or three for windows of five minutes, and each minute's last
alerting window is found among the panes when the block is closed. So no action is copied into a hundred windows, a
batch costs as much as its own actions, and Spark drops what is too old to matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.timefmt import DAY_MS, MINUTE_MS
from shoplens.operators import alerts, ingest
from shoplens.schemas import ALERT_COLUMNS
from shoplens.sources import storage
from shoplens.streaming.jobs import _trigger

#: An action this much later than its arrival has a wrong clock, which must not close everybody's windows.
AHEAD_MS = DAY_MS
#: Minutes judged together. Longer blocks keep fewer copies of a pane in the state, but an alert may wait for the block's end.
BLOCK_MS = 3 * MINUTE_MS
ALERT_SCHEMA = ("doc_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, "
                "ts bigint, alert_date string")


@dataclass
class PanePaths:
    alerts: str
    checkpoint: str
    rejects: str | None = None


def device_panes(actions: DataFrame, delay_ms: int, slide_ms: int = alerts.SLIDE_MS) -> DataFrame:
    """What each device did in each pane: ``mid, pane_time, pane``. Redelivered records count once.

    Of a pane with a click, only the click is kept.
    """
    timed = actions.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", f"{delay_ms} milliseconds")
    panes = timed.groupBy("mid", F.window("event_time", f"{slide_ms} milliseconds").alias("span")).agg(*alerts.pane_evidence())
    return panes.select("mid", F.window_time("span").alias("pane_time"), F.struct(
        F.unix_millis("span.start").alias("start"), alerts.unless_clicked(F.col("uids")).alias("uids"),
        alerts.unless_clicked(F.col("item_ids")).alias("item_ids"),
        alerts.unless_clicked(alerts.action_list("actions")).alias("events"), "clicked").alias("pane"))


def minute_alerts(panes: DataFrame, length_ms: int = alerts.WINDOW_MS, slide_ms: int = alerts.SLIDE_MS,
                  min_accounts: int = alerts.MIN_ACCOUNTS, block_ms: int = BLOCK_MS) -> DataFrame:
    """One alert per device and minute, from the last of its windows that meets the abuse rule.

    The minutes of a block are judged together when its last one is closed.
    """
    if length_ms % MINUTE_MS or block_ms % MINUTE_MS or MINUTE_MS % slide_ms:
        raise ValueError("the window length and the block must be whole minutes, and a minute whole slides")
    span = F.window("pane_time", f"{length_ms + block_ms} milliseconds", f"{block_ms} milliseconds").alias("span")
    blocks = panes.groupBy("mid", span).agg(
        F.collect_list("pane").alias("panes"), F.sum(F.size("pane.uids")).alias("claims"))
    end = F.unix_millis("span.end")

    def held(at: Column) -> Column:
        return F.filter("panes", lambda p: (p["start"] >= at - length_ms) & (p["start"] < at))

    def alerting(at: Column) -> Column:
        return (F.size(alerts.in_any(held(at), "uids")) >= min_accounts) & ~F.exists(held(at), lambda p: p["clicked"])

    # Most blocks don't have enough accounts in all their panes together, even if none claims twice.
    starts = F.sequence(end - block_ms, end - MINUTE_MS, F.lit(MINUTE_MS).cast("bigint"))
    busy = blocks.where(F.col("claims") >= min_accounts).select("mid", "panes", F.explode(starts).alias("minute"))
    ends = F.sequence(F.col("minute"), F.col("minute") + (MINUTE_MS - slide_ms), F.lit(slide_ms).cast("bigint"))
    last = F.array_max(F.filter(ends, alerting))
    found = busy.select("mid", "panes", last.alias("win_end")).where("win_end IS NOT NULL")
    mine = found.select("mid", "win_end", F.array_sort(held(F.col("win_end"))).alias("panes"))
    return alerts.alert_rows(mine.select(
        "mid", "win_end", F.array_sort(alerts.in_any(F.col("panes"), "uids")).alias("uids"),
        F.array_sort(alerts.in_any(F.col("panes"), "item_ids")).alias("item_ids"),
        F.flatten(F.transform("panes", lambda p: p["events"])).alias("events")))


def start_pane_alerts(source: DataFrame, paths: PanePaths, delay_ms: int, available_now: bool = False) -> list[StreamingQuery]:
    """Start the alert job over an action topic stream, and a second query that sets unusable records apart.

    ``delay_ms`` is how late an action may come; later ones are dropped. An alert is written when
    its block of minutes can't change any more. The file sink takes each batch once, so replays
    and restarts leave the collection unchanged.
    """
    rows = ingest.classify(source, "action")
    ahead = F.col("ts") > F.unix_millis("arrived_at") + AHEAD_MS
    found = minute_alerts(device_panes(rows.where(F.col("reason").isNull() & ~ahead), delay_ms))
    writers = [found.select(*ALERT_COLUMNS).writeStream.format("parquet").partitionBy("alert_date")
               .option("path", paths.alerts).option("checkpointLocation", f"{paths.checkpoint}/alerts")]
    if paths.rejects:
        bad = rows.withColumn("reason", F.coalesce("reason", F.when(ahead, "clock_ahead")))
        writers.append(ingest.rejected_rows(bad, "action").writeStream.format("parquet")
                       .option("path", paths.rejects).option("checkpointLocation", f"{paths.checkpoint}/rejects"))
    return [_trigger(writer, available_now).start() for writer in writers]


def read_alerts(spark: SparkSession, paths: PanePaths) -> DataFrame:
    """The alert collection; empty before the first alert."""
    if not storage.exists(spark, paths.alerts):
        return spark.createDataFrame([], ALERT_SCHEMA).select(*ALERT_COLUMNS)
    return storage.read_table(spark, paths.alerts, ALERT_SCHEMA).select(*ALERT_COLUMNS)


def closing_record(spark: SparkSession, offset: int = 1 << 62) -> DataFrame:
    """A topic record that says that no more actions come, so that the windows still open are closed.

    It is a click on no real item, a thousand years from now; its own window never closes.
    """
    late = 32_503_680_000_000
    value = F.to_json(F.struct(F.lit("end of input").alias("mid"), F.lit(alerts.CLICK).alias("evid"), F.lit("none").alias("itemid"),
                               F.lit(late).alias("ts")))
    return spark.range(1).select(F.lit(offset).cast("bigint").alias("msg_offset"), F.lit(0).alias("msg_partition"),
                                 F.timestamp_millis(F.lit(late)).alias("arrived_at"), value.alias("value"))
