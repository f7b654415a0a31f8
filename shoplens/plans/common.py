"""Shared inputs of the named queries, built from a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timefmt import calendar_day
from shoplens.operators import activity, ingest, revenue
from shoplens.sources import tables


def launches(spark: SparkSession, data_dir: str, tz: str = "UTC", dedup: bool = True,
             extra: tuple[str, ...] = ()) -> DataFrame:
    return ingest.startup_logs(tables.topic(spark, data_dir, "launch"), tz, dedup, extra)


def launch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and account of every distinct launch record; copies are dropped after parsing, without their text."""
    return launches(spark, data_dir, dedup=False).select(*ingest.MSG_KEY, "log_date", "uid").distinct()


def actions(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    return ingest.event_logs(tables.topic(spark, data_dir, "action"), dedup=dedup)


def order_rows(spark: SparkSession, data_dir: str, dedup: bool = True) -> DataFrame:
    return ingest.orders(tables.topic(spark, data_dir, "order"), dedup=dedup)


def dau(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """First launch per device-day over the whole history (copies cannot change it)."""
    return activity.first_launch(launches(spark, data_dir, tz, dedup=False))


def dau_hours(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Hour of the first launch per device-day, for figures that need no more of the launch."""
    return activity.first_launch(launches(spark, data_dir, tz, dedup=False), columns=["log_hour"])


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table: newest valid record per order id (copies cannot change it)."""
    return revenue.order_table(order_rows(spark, data_dir, dedup=False))


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount, province and creation time of each order, for revenue figures."""
    return revenue.order_table(order_rows(spark, data_dir, dedup=False),
                               ["id", "total_amount", "province_id", "create_date", "create_hour"])


def latest_date(spark: SparkSession, data_dir: str) -> Column:
    """The most recent date of a valid launch or order record, as a scalar subquery.

    It stands in for "today" when a dashboard query is asked without a date. Two
    scans with map-side maxima; no rows are shuffled.
    """
    dates = (launches(spark, data_dir, dedup=False).select(F.col("log_date").alias("d"))
             .unionByName(order_rows(spark, data_dir, dedup=False).select(F.col("create_date").alias("d"))))
    return dates.where(calendar_day(F.col("d")).isNotNull()).select(F.max("d")).scalar()


def date_or_latest(spark: SparkSession, data_dir: str, date: str | None) -> Column:
    return F.lit(date) if date else latest_date(spark, data_dir)
