"""The order table and revenue (GMV) metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.timefmt import instant_date
from shoplens.schemas import MONEY, ORDER_COLUMNS


def latest_per_key(rows: DataFrame, keys: list[str], version: list[str], columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest version (the last write wins).

    A single grouped ``max`` of a struct led by the version columns: it is combined
    map-side, so a key repeated across a whole partition leaves it as one row.
    """
    payload = [c for c in columns if c not in keys]
    best = F.max(F.struct(*[F.col(v).alias(f"_v{i}") for i, v in enumerate(version)],
                          *[F.col(c) for c in payload])).alias("_best")
    out = rows.groupBy(*keys).agg(best)
    return out.select(*[F.col(k) for k in keys], *[F.col("_best")[c].alias(c) for c in payload]).select(*columns)


def order_table(order_rows: DataFrame, columns: list[str] = ORDER_COLUMNS) -> DataFrame:
    """One row per order id from its newest valid record (highest ``msg_offset``).

    ``columns`` are the ones asked for, ``id`` among them; others are not shuffled.
    """
    return latest_per_key(order_rows, ["id"], ["msg_offset", "msg_partition"], columns)


def _money_sum(col: str = "total_amount"):
    # Sum exactly in decimal, then present as double; null when every amount is null.
    return F.sum(col).cast("double")


def gmv_total(orders: DataFrame) -> DataFrame:
    """Order amount per creation date, any status."""
    return orders.groupBy("create_date").agg(_money_sum().alias("gmv"))


def gmv_hourly(orders: DataFrame) -> DataFrame:
    """Order amount per creation date and hour."""
    return orders.groupBy("create_date", "create_hour").agg(_money_sum().alias("sum_amount"))


def order_changes_by_day(records: DataFrame) -> DataFrame:
    """Signed revenue changes: ``create_date, arrival_date, orders, amount``, summed up per order and day.

    ``records`` are valid order records with ``arrived_at``. An order whose newest record changes on a day takes its
    old amount from its old creation date and adds the new one to the new date. Copies change nothing.
    """
    version = ["msg_offset", "msg_partition"]
    columns = ["id", "arrival_date", "create_date", F.coalesce("total_amount", F.lit(0).cast(MONEY)).alias("total_amount"), *version]
    rows = records.withColumn("arrival_date", instant_date(F.col("arrived_at"))).select(*columns)
    # One row per order and day of arrival, so the windows hold few rows however often an order is sent.
    daily = latest_per_key(rows, ["id", "arrival_date"], version, rows.columns)
    days = Window.partitionBy("id").orderBy("arrival_date")
    newest = F.max(F.struct(*version, "create_date", "total_amount"))
    seen = daily.select("arrival_date", newest.over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
                        newest.over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("new"))

    def change(side: str, sign: int) -> Column:
        return F.struct(F.col(side)["create_date"].alias("create_date"), F.lit(sign).alias("orders"),
                        (sign * F.col(side)["total_amount"]).cast(MONEY).alias("amount"))

    changes = F.when(F.col("old").isNull(), F.array(change("new", 1))).otherwise(F.array(change("old", -1), change("new", 1)))
    return seen.where(~F.col("old").eqNullSafe(F.col("new"))).select("arrival_date", F.inline(changes))


def restatements(changes: DataFrame) -> DataFrame:
    """Per creation date, the days on which its orders or revenue changed, by how much, and the revenue then."""
    per_day = changes.groupBy("create_date", "arrival_date").agg(
        F.sum("orders").cast("bigint").alias("order_change"), F.sum("amount").cast("decimal(28,2)").alias("amount_change"))
    so_far = Window.partitionBy("create_date").orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, 0)
    return (per_day.withColumn("amount", F.sum("amount_change").over(so_far).cast("decimal(28,2)"))
            .where("order_change <> 0 OR amount_change <> 0"))


def payment_state(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare payments (``order_id``, ``amount``) with the amounts of their orders, one row per order id in either.

    Payments without an order id share a row. A payment or order without a readable amount leaves it ``unclear``.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid"), F.count_if(F.col("amount").isNull()).alias("unread"))
    o = orders.select(F.col("id").alias("o_id"), F.col("total_amount").alias("order_amount"))
    total = F.coalesce("paid", F.lit(0)).cast("decimal(28,2)")
    state = (F.when(F.col("o_id").isNull(), "no_order").when(F.col("payments").isNull(), "unpaid")
             .when(F.col("order_amount").isNull() | (F.col("unread") > 0), "unclear")
             .when(total < F.col("order_amount"), "short").when(total == F.col("order_amount"), "settled").otherwise("excess"))
    return paid.join(o, F.col("order_id") == F.col("o_id"), "full").select(
        F.coalesce("order_id", "o_id").alias("order_id"), F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
        "order_amount", total.alias("paid"), state.alias("state"))


def province_gmv_daily(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and revenue per creation date and province, with the province name."""
    per = orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"), _money_sum().alias("gmv"))
    names = provinces.select(F.col("id").cast("string").alias("province_id"), F.col("name").alias("province_name"))
    return (per.join(names, "province_id", "left")
            .select("create_date", "province_id", "province_name", "orders", "gmv"))
