"""Launch-side queries: ingestion, daily active devices, new devices and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, bitmaps, ingest
from shoplens.plans import common
from shoplens.schemas import DAU_COLUMNS
from shoplens.session import run_folder


def ingest_startup_log(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Valid launch records, one per distinct record, with date and hour in ``tz``."""
    return common.launches(spark, data_dir, tz).select(*ingest.LAUNCH_COLUMNS)


def first_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest launch of every device on every day."""
    return common.dau(spark, data_dir).select(*DAU_COLUMNS)


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per day."""
    return activity.dau_total(common.dau_hours(spark, data_dir))


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day by the hour of their first launch."""
    return activity.dau_hourly(common.dau_hours(spark, data_dir))


def dau_hourly_in_zone(spark: SparkSession, data_dir: str, tz: str = "Asia/Shanghai") -> DataFrame:
    """Devices per local day and hour of their first local launch, days taken in ``tz``."""
    return activity.dau_hourly(common.dau_hours(spark, data_dir, tz))


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices first seen on each date (from device-day rows: one per device and day)."""
    return activity.new_devices(common.dau_hours(spark, data_dir))


def _cutoff(spark: SparkSession, data_dir: str, cutoff: int | None):
    if cutoff is not None:
        return F.lit(cutoff)
    # Midpoint of the topic's offsets: launches before it form the seen set.
    msgs = common.launches(spark, data_dir, dedup=False)
    return msgs.select(F.floor((F.max("msg_offset") + F.min("msg_offset") + 1) / 2)).scalar()


def unseen_devices(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Launches at or after the cut-off offset of devices not seen that day before it."""
    logs = common.launches(spark, data_dir)
    c = _cutoff(spark, data_dir, cutoff)
    seen = logs.where(F.col("msg_offset") < c)
    return activity.unseen(logs.where(F.col("msg_offset") >= c), seen).select(*ingest.LAUNCH_COLUMNS)


def unseen_devices_one_day(spark: SparkSession, data_dir: str, date: str | None = None,
                           cutoff: int | None = None) -> DataFrame:
    """For one date, later launches of devices absent from that day's seen set.

    One day's seen set is bounded by the devices active that day; Spark broadcasts it
    while it is small enough. Without a date, the last day that has launches before the
    cut-off is used.
    """
    logs = common.launches(spark, data_dir)
    c = _cutoff(spark, data_dir, cutoff)
    d = F.lit(date) if date else logs.where(F.col("msg_offset") < c).select(F.max("log_date")).scalar()
    day = logs.where(F.col("log_date") == d)
    seen = day.where(F.col("msg_offset") < c).select("log_date", "mid").distinct()
    return activity.unseen(day.where(F.col("msg_offset") >= c), seen).select(*ingest.LAUNCH_COLUMNS)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and first-seen accounts per day."""
    return activity.daily_activity(common.launch_days(spark, data_dir))


def dau_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running device total through each day, hour by hour."""
    return activity.dau_cumulative(activity.dau_hourly(common.dau_hours(spark, data_dir)))


def hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices with any launch in each hour."""
    return activity.hourly_active(common.launches(spark, data_dir, dedup=False))


def active_devices_rolling(spark: SparkSession, data_dir: str, lengths: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Distinct devices active within the last 7 and 30 days up to each date, from one bitmap per day."""
    days = common.launches(spark, data_dir, dedup=False).select("log_date", "mid").distinct()
    path = run_folder(spark, "device_bitmaps")
    bitmaps.device_bitmaps(days, bitmaps.numbered(days), ["log_date"]).write.parquet(path)
    return bitmaps.rolling_devices(spark.read.parquet(path), list(lengths))


def dau_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day by os, channel and version of the first launch."""
    return activity.dau_by_channel(common.dau(spark, data_dir))


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate devices per day, from mergeable hourly sketches."""
    return activity.dau_approx(common.launches(spark, data_dir, dedup=False))


def hourly_active_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per hour."""
    return activity.hourly_active_approx(common.launches(spark, data_dir, dedup=False))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch records that reached the topic on a later day than they happened."""
    return activity.late_launches(common.launches(spark, data_dir, extra=("arrived_at",)))


def stream_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """A few first-launch rows, as a person watching the DAU job sees them."""
    return activity.preview(common.dau(spark, data_dir), rows).select(*DAU_COLUMNS)


def device_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Visits: launches of each device grouped into sessions that a gap separates."""
    records = common.launches(spark, data_dir, dedup=False).select(*ingest.MSG_KEY, "mid", "ts").distinct()
    return activity.sessions(records, gap_ms)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the devices first seen on each date, how many came back a number of days later."""
    return activity.retention(common.dau_hours(spark, data_dir))
