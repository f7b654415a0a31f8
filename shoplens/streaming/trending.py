"""The products viewed most within the last hour, renewed every few minutes.

The job sums up clicks once per item, device and pane (as long as windows slide) in Spark's windowed
state and stores closed panes by date. The ranking reads only the panes of the windows that are asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from shoplens.functions.timefmt import HOUR_MS, MINUTE_MS, date_label
from shoplens.operators import alerts, ingest
from shoplens.sources import storage
from shoplens.streaming.jobs import _trigger
from shoplens.streaming.pane_alerts import AHEAD_MS

LENGTH_MS, SLIDE_MS, SHOWN = HOUR_MS, 5 * MINUTE_MS, 10
PANE_SCHEMA = "pane bigint, itemid string, mid string, clicks bigint, pane_date string"


@dataclass
class TrendPaths:
    panes: str
    checkpoint: str
    rejects: str


def start_trending(source: DataFrame, paths: TrendPaths, delay_ms: int, slide_ms: int = SLIDE_MS,
                   available_now: bool = False) -> list[StreamingQuery]:
    """Start the job over an action topic stream; actions later than ``delay_ms`` are dropped.

    Redelivered records count once. A second query sets unusable records apart.
    """
    rows = ingest.classify(source, "action")
    clicks = (rows.where((F.col("reason").isNull()) & (F.col("evid") == alerts.CLICK) & F.col("itemid").isNotNull()
                         & (F.col("ts") <= F.unix_millis("arrived_at") + AHEAD_MS))
              .withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", f"{delay_ms} milliseconds")
              .dropDuplicates([*ingest.MSG_KEY, "event_time"]))
    start = F.unix_millis("span.start")
    panes = (clicks.groupBy(F.window("event_time", f"{slide_ms} milliseconds").alias("span"), "itemid", "mid")
             .agg(F.count(F.lit(1)).alias("clicks"))
             .select(start.alias("pane"), "itemid", "mid", "clicks", date_label(start).alias("pane_date")))
    writers = [panes.writeStream.format("parquet").partitionBy("pane_date").option("path", paths.panes)
               .option("checkpointLocation", f"{paths.checkpoint}/panes"),
               ingest.rejected_rows(rows, "action").writeStream.format("parquet").option("path", paths.rejects)
               .option("checkpointLocation", f"{paths.checkpoint}/rejects")]
    return [_trigger(writer, available_now).start() for writer in writers]


def trending(panes: DataFrame, length_ms: int = LENGTH_MS, slide_ms: int = SLIDE_MS, shown: int = SHOWN) -> DataFrame:
    """``win_end, rank, itemid, clicks, devices``: the items clicked most in each window; ties go to the smaller id."""
    ends = F.sequence(F.col("pane") + slide_ms, F.col("pane") + length_ms, F.lit(slide_ms).cast("bigint"))
    counted = (panes.withColumn("win_end", F.explode(ends)).groupBy("win_end", "itemid")
               .agg(F.sum("clicks").alias("clicks"), F.count_distinct("mid").alias("devices")))
    rank = F.row_number().over(Window.partitionBy("win_end").orderBy(F.desc("clicks"), "itemid"))
    return counted.withColumn("rank", rank).where(F.col("rank") <= shown).select("win_end", "rank", "itemid", "clicks", "devices")


def read_panes(spark: SparkSession, paths: TrendPaths) -> DataFrame:
    """The stored panes; a filter on ``pane_date`` reads only those dates."""
    if not storage.exists(spark, paths.panes):
        return spark.createDataFrame([], PANE_SCHEMA)
    return storage.read_table(spark, paths.panes, PANE_SCHEMA)
