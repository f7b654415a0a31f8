"""The sale detail, kept up to date while order lines and orders arrive in any order.

Lines and order records are two streams, joined on the order's id. Each waits in the join's state for
the other, however late that comes; the state has only the columns that the sale detail needs. A newer record
of an order meets all its lines again, so the stored lines take its values and move to its date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ingest, sales
from shoplens.operators.revenue import latest_per_key
from shoplens.schemas import SALE_COLUMNS
from shoplens.sources import storage
from shoplens.streaming.jobs import _trigger

LINE_SCHEMA = "id bigint, order_id bigint, sku_id bigint, order_price decimal(10,2), sku_num bigint"
_VERSION = ["msg_offset", "msg_partition"]
_ORDER = ["user_id", "province_id", "create_date", *_VERSION]
STORED_SCHEMA = ("order_detail_id string, order_id string, user_id string, sku_id string, user_gender string, user_age int, "
                 "user_level int, sku_price decimal(18,2), sku_name string, sku_tm_id string, sku_num bigint, "
                 "province_id string, reason string, msg_offset bigint, msg_partition int, dt string")


@dataclass
class SalePaths:
    detail: str
    lines: str
    rejects: str
    checkpoint: str


def sale_batch(pairs: DataFrame, users: DataFrame, skus: DataFrame, path: str) -> None:
    """Store the lines that met an order record in one micro-batch; the newest record of each order counts."""
    line = ["id", "order_id", "sku_id", "order_price", "sku_num"]
    newest = latest_per_key(pairs, line, _VERSION, line + _ORDER).persist()
    try:
        orders = newest.select(F.col("order_id").cast("string").alias("id"), *_ORDER)
        found = sales.sale_lines(newest.select(*line), latest_per_key(orders, ["id"], _VERSION, orders.columns), users, skus, _VERSION)
        storage.upsert(pairs.sparkSession, found, path, ["order_detail_id"], _VERSION, "dt")
    finally:
        newest.unpersist()


def start_sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame, paths: SalePaths,
                      available_now: bool = False) -> list[StreamingQuery]:
    """Start the job over streams of order lines and order messages; ``users`` and ``skus`` are read as they stand.

    Two more queries keep the ids of all lines, to tell those without an order, and the unusable order messages.
    """
    records = ingest.classify(orders, "order")
    valid = records.where("reason IS NULL").select(F.col("id").alias("_order"), *_ORDER)
    pairs = lines.join(valid, F.col("order_id").cast("string") == F.col("_order"))
    writers = [
        pairs.writeStream.option("checkpointLocation", f"{paths.checkpoint}/detail")
        .foreachBatch(lambda batch, _id: sale_batch(batch, users, skus, paths.detail)),
        lines.select("id", "order_id").writeStream.format("parquet").option("path", paths.lines)
        .option("checkpointLocation", f"{paths.checkpoint}/lines"),
        ingest.rejected_rows(records, "order").writeStream.format("parquet").option("path", paths.rejects)
        .option("checkpointLocation", f"{paths.checkpoint}/rejects"),
    ]
    return [_trigger(writer, available_now).start() for writer in writers]


def _stored(spark: SparkSession, paths: SalePaths) -> DataFrame:
    if not storage.exists(spark, paths.detail):
        return spark.createDataFrame([], STORED_SCHEMA)
    return storage.read_table(spark, paths.detail, STORED_SCHEMA).fillna("", ["dt"])


def read_sale_detail(spark: SparkSession, paths: SalePaths) -> DataFrame:
    """The sale detail as it stands; a filter on ``dt`` reads only that date."""
    return _stored(spark, paths).where("reason IS NULL").select(*SALE_COLUMNS)


def read_orphans(spark: SparkSession, paths: SalePaths) -> DataFrame:
    """``id, order_id, reason``: lines that arrived but still lack their order, buyer or product."""
    lines = spark.read.schema("id bigint, order_id bigint").parquet(paths.lines).distinct()
    known = _stored(spark, paths).select(F.col("order_detail_id").cast("bigint").alias("id"), "reason", F.lit(True).alias("met"))
    return (lines.join(known, "id", "left").where("met IS NULL OR reason IS NOT NULL")
            .select("id", "order_id", F.coalesce("reason", F.lit("no_order")).alias("reason")))
