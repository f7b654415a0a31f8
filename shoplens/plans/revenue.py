"""Order-side queries: ingestion, the order table and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from shoplens.operators import cdc, ingest, revenue
from shoplens.plans import common
from shoplens.schemas import MONEY
from shoplens.sources import tables


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order records, one per distinct record, with creation date and hour."""
    return common.order_rows(spark, data_dir).select(*ingest.ORDER_ROW_COLUMNS)


def gmv_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount per creation date."""
    return revenue.gmv_total(common.order_amounts(spark, data_dir))


def gmv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount per creation date and hour."""
    return revenue.gmv_hourly(common.order_amounts(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """On which later days the revenue of a creation date still changed, and by how much."""
    records = ingest.orders(tables.topic(spark, data_dir, "order"), dedup=False, extra=("arrived_at",))
    return revenue.restatements(revenue.order_changes_by_day(records)).select(
        "create_date", "arrival_date", "order_change", "amount_change", "amount")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was paid for each order against its amount."""
    versions = cdc.mirror_versions(tables.binlog(spark, data_dir).where("table_name = 'payment_info'"))
    payments = revenue.latest_per_key(versions, cdc.MIRROR_KEYS, cdc.MIRROR_VERSION, versions.columns).where("NOT removed")
    fields = F.from_json("row_json", "order_id string, total_amount string")
    return revenue.payment_state(payments.select(fields["order_id"].alias("order_id"),
                                                 fields["total_amount"].try_cast(MONEY).alias("amount")),
                                 common.order_amounts(spark, data_dir))


def province_gmv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per creation date and province."""
    return revenue.province_gmv_daily(common.order_amounts(spark, data_dir), tables.load(spark, data_dir, "provinces"))
