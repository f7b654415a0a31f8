"""The order feed: change entries from a topic become order messages, stored orders and revenue.

Two jobs, joined by the order topic. The first publishes inserted order rows; the second loads
them into an order table that keeps the newest insert of each order. Entries and messages may
come repeatedly: the table takes copies as one, so neither job keeps any state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ingest
from shoplens.schemas import ORDER_COLUMNS
from shoplens.sources import versions
from shoplens.streaming import jobs


@dataclass
class FeedPaths:
    """Where the feed keeps its data; ``topic`` is a folder, or a topic name with ``fmt="kafka"``."""

    topic: str
    orders: str
    checkpoint: str
    rejects: str


def start_publishing(changes: DataFrame, paths: FeedPaths, fmt: str = "parquet", options: dict[str, str] | None = None,
                     available_now: bool = False) -> list[StreamingQuery]:
    """Publish the inserted orders of a change topic, and set its unreadable entries apart.

    ``options`` go to the order topic, such as ``kafka.bootstrap.servers``.
    """
    entries = ingest.change_entries(changes)
    unreadable = entries.where(F.col("reason").isNotNull()).select(*ingest.MSG_KEY, "value", "reason")
    apart = (unreadable.writeStream.option("checkpointLocation", f"{paths.checkpoint}/unreadable")
             .format("parquet").option("path", f"{paths.rejects}/entries"))
    return [jobs.start_cdc(entries.where(F.col("reason").isNull()), paths.topic, f"{paths.checkpoint}/published",
                           fmt=fmt, available_now=available_now, options=options, unique=False),
            jobs._trigger(apart, available_now).start()]


def load_batch(messages: DataFrame, paths: FeedPaths) -> None:
    """Add one batch of order messages to the order table, and invalid ones to the rejects."""
    rows = ingest.parse_orders(messages, ["seq", "row_index"]).persist()
    try:
        valid = rows.where(F.col("reason").isNull())
        versions.append(valid.select(*ORDER_COLUMNS, "seq", "row_index", F.lit(False).alias("removed")), paths.orders)
        invalid = rows.where(F.col("reason").isNotNull()).select("seq", "row_index", "value", "reason")
        invalid.write.mode("append").parquet(f"{paths.rejects}/orders")
    finally:
        rows.unpersist()


def start_loading(messages: DataFrame, paths: FeedPaths, available_now: bool = False) -> StreamingQuery:
    """Load the messages of the order topic into the order table."""
    writer = (messages.writeStream.option("checkpointLocation", f"{paths.checkpoint}/loaded")
              .foreachBatch(lambda df, _id: load_batch(df, paths)))
    return jobs._trigger(writer, available_now).start()


def hourly_revenue(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    """Orders and revenue per creation date and hour, from the newest insert of each order."""
    needed = ("id string, create_date string, create_hour string, total_amount decimal(18,2), seq bigint, "
              "row_index int, removed boolean")
    orders = versions.current(spark, paths.orders, needed, ["id"], ["seq", "row_index"])
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("gmv"))
