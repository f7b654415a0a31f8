"""Dashboard queries: metric tiles, hourly comparisons, maps, day-over-day and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import activity, reports, revenue
from shoplens.plans import common


def realtime_total(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Three tiles for a date (default: the latest date in the data)."""
    d = common.date_or_latest(spark, data_dir, date)
    dau = common.dau_hours(spark, data_dir)
    # First-seen dates come from the device-day rows, so the query shuffles launches once.
    return reports.realtime_total(dau, activity.device_first_dates(dau), common.order_amounts(spark, data_dir), d)


def realtime_hours(spark: SparkSession, data_dir: str, metric: str = "dau", date: str | None = None) -> DataFrame:
    """24-hour comparison of a metric with the previous day (default: devices, latest date)."""
    d = common.date_or_latest(spark, data_dir, date)
    return reports.realtime_hours(metric, common.dau_hours(spark, data_dir), common.order_amounts(spark, data_dir), d)


def realtime_hours_revenue(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """The revenue form of the 24-hour comparison."""
    return realtime_hours(spark, data_dir, reports.GMV_METRIC, date)


def hourly_comparison_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-hour comparison of both metrics for every date."""
    return reports.hourly_comparison_all_days(common.dau_hours(spark, data_dir), common.order_amounts(spark, data_dir))


def hour_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, hour -> value maps of devices and revenue."""
    return reports.hour_maps(activity.dau_hourly(common.dau_hours(spark, data_dir)),
                             revenue.gmv_hourly(common.order_amounts(spark, data_dir)))


def _daily(spark: SparkSession, data_dir: str):
    rows = common.dau_hours(spark, data_dir)
    dau = activity.dau_total(rows)
    new = activity.new_devices(rows)
    gmv = revenue.gmv_total(common.order_amounts(spark, data_dir))
    return dau, new, gmv


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of devices, new devices and revenue against the previous calendar day."""
    return reports.day_over_day(*_daily(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: devices, new devices, launches, orders, revenue and revenue per device."""
    dau, new, _ = _daily(spark, data_dir)
    act = activity.daily_activity(common.launch_days(spark, data_dir))
    return reports.daily_kpis(dau, new, act, common.order_amounts(spark, data_dir))


def realtime_total_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the JSON texts of the totals page and both hourly comparisons."""
    totals = reports.totals_all_days(*_daily(spark, data_dir))
    comparison = reports.hourly_comparison_all_days(common.dau_hours(spark, data_dir), common.order_amounts(spark, data_dir))
    return reports.dashboard_json(totals, comparison)
