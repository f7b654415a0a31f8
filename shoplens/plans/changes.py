"""Change-log queries: row images, feed monitoring, current order state and order loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import cdc, ingest
from shoplens.schemas import ORDER_COLUMNS
from shoplens.session import run_folder
from shoplens.sources import storage, tables, versions


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.distinct_entries(tables.binlog(spark, data_dir))


def cdc_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row change with before and after images as JSON."""
    return cdc.row_images(_entries(spark, data_dir))


def cdc_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and changed rows per day, database, entry type, table and event."""
    return cdc.feed_summary(_entries(spark, data_dir))


def cdc_messages(spark: SparkSession, data_dir: str, database: str = "shop", table: str = "order_info",
                 event: str = "INSERT") -> DataFrame:
    """One JSON message per inserted order row: the batch form of the change router."""
    chosen = cdc.select_changes(tables.binlog(spark, data_dir), database, table, event)
    return cdc.after_messages(cdc.distinct_entries(chosen))


def merge_orders(spark: SparkSession, entries: DataFrame, path: str) -> DataFrame:
    """Merge change entries into the order table stored at ``path`` and return its live orders.

    Entries may come in parts, repeated or late: deleted orders stay deleted.
    """
    versions.append(cdc.order_changes(entries), path)
    return cdc.order_rows(versions.current(spark, path, cdc.ORDER_VERSION_SCHEMA, ["id"], ["seq", "row_index"]))


def cdc_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the order table, merged from the change log into a stored table."""
    return merge_orders(spark, tables.binlog(spark, data_dir), f"{run_folder(spark, 'current_orders')}/orders")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with its time of validity."""
    return cdc.order_history(cdc.order_changes(tables.binlog(spark, data_dir)))


def merge_mirror(spark: SparkSession, entries: DataFrame, path: str, database: str = "shop") -> DataFrame:
    """Merge change entries into the stored copies of a database's tables and return their current rows.

    Changes without a table name or id are written to ``path``/rejects.
    """
    versions.append(cdc.mirror_versions(entries, database), f"{path}/rows", "table_name")
    versions.append(cdc.mirror_rejects(entries, database), f"{path}/rejects")
    # Parquet stores an empty partition value as null; every stored row has a table name.
    return (versions.current(spark, f"{path}/rows", cdc.MIRROR_SCHEMA, cdc.MIRROR_KEYS, cdc.MIRROR_VERSION)
            .select(F.coalesce("table_name", F.lit("")).alias("table_name"), "id", "row_json",
                    F.col("seq").alias("last_seq")))


def shop_mirror(spark: SparkSession, data_dir: str, database: str = "shop") -> DataFrame:
    """The current rows of every table of the shop database, kept from its change log."""
    return merge_mirror(spark, tables.binlog(spark, data_dir), run_folder(spark, "shop_mirror"), database)


def order_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders and their amount per creation date and current status, from the change log."""
    return cdc.status_by_day(cdc.current_orders(cdc.order_changes(tables.binlog(spark, data_dir))))


def order_status_funnel(spark: SparkSession, data_dir: str,
                        statuses: tuple[str, ...] = ("1001", "1002", "1003", "1004", "1005")) -> DataFrame:
    """Per creation date and status, the live orders that stand there and those that got at least that far."""
    return cdc.status_funnel(cdc.current_orders(cdc.order_changes(tables.binlog(spark, data_dir))), statuses)


def cdc_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows parsed from the change messages, ranked by ``(seq, row_index)``."""
    msgs = cdc_messages(spark, data_dir)
    return ingest.parse_orders(msgs, ["seq", "row_index"])


def cdc_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order inserts loaded from the change log into a date-partitioned order table by id.

    Messages that cannot become orders are written to a table of rejects beside it.
    """
    rows = cdc_order_rows(spark, data_dir)
    valid = rows.where(rows.reason.isNull()).select(*ORDER_COLUMNS, "seq", "row_index")
    path = run_folder(spark, "cdc_orders")
    storage.upsert(spark, valid, f"{path}/orders", ["id"], ["seq", "row_index"], "create_date")
    _rejects(rows).write.parquet(f"{path}/rejects")
    return storage.read_table(spark, f"{path}/orders", valid.schema).fillna("", ["create_date"]).select(*ORDER_COLUMNS)


def cdc_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that cannot become orders, with the reason."""
    return _rejects(cdc_order_rows(spark, data_dir))


def _rejects(rows: DataFrame) -> DataFrame:
    return rows.where(rows.reason.isNotNull()).select("seq", "row_index", "value", "reason")

