"""Exact distinct device counts that can be merged, from bitmaps over dense device numbers.

Every device gets a number once: its place in one of ``BUCKETS`` groups. A day's devices are then a few
bitmaps, and the devices of any stretch of days are found by joining bitmaps, without looking at a launch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Groups that number their devices by themselves.
BUCKETS = 4_096


def numbered(devices: DataFrame, known: DataFrame | None = None, buckets: int = BUCKETS) -> DataFrame:
    """``mid, bucket, number`` for the devices ``mid`` that ``known`` has no number for yet.

    Numbers start at 1 in each bucket and go on after those of ``known``, so stored bitmaps stay right.
    """
    fresh = devices.select("mid").where("mid IS NOT NULL").distinct()
    if known is not None:
        fresh = fresh.join(known.select("mid"), "mid", "left_anti")
    fresh = fresh.withColumn("bucket", F.pmod(F.xxhash64("mid"), F.lit(buckets)).cast("int"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("mid")).cast("bigint")
    if known is None:
        return fresh.select("mid", "bucket", place.alias("number"))
    taken = known.groupBy("bucket").agg(F.max("number").alias("taken"))
    return (fresh.withColumn("place", place).join(taken, "bucket", "left")
            .select("mid", "bucket", (F.col("place") + F.coalesce("taken", F.lit(0))).alias("number")))


def device_bitmaps(rows: DataFrame, numbers: DataFrame, by: list[str]) -> DataFrame:
    """``by, bucket, block, devices``: bitmaps of the devices in each group of ``rows`` (``mid`` and the columns ``by``)."""
    block = F.bitmap_bucket_number("number").alias("block")
    return (rows.select("mid", *by).distinct().join(numbers, "mid").groupBy(*by, "bucket", block)
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("devices")))


def distinct_devices(bitmaps: DataFrame, by: list[str]) -> DataFrame:
    """``by, active``: how many devices the bitmaps of each group hold together."""
    return (bitmaps.groupBy(*by, "bucket", "block").agg(F.bitmap_or_agg("devices").alias("devices"))
            .groupBy(*by).agg(F.sum(F.bitmap_count("devices")).alias("active")))


def rolling_devices(daily: DataFrame, lengths: list[int]) -> DataFrame:
    """``log_date, days, active, dau, stickiness``: devices of the last ``days`` days up to each date of ``daily`` bitmaps."""
    dates = daily.select("log_date").distinct()
    until = F.sequence(F.to_date("log_date"), F.date_add(F.to_date("log_date"), F.col("days") - 1))
    spread = (daily.withColumn("days", F.explode(F.array(*map(F.lit, lengths))))
              .withColumn("log_date", F.explode(until)).withColumn("log_date", F.col("log_date").cast("string"))
              .join(dates, "log_date", "left_semi"))
    dau = distinct_devices(daily, ["log_date"]).withColumnRenamed("active", "dau")
    return distinct_devices(spread, ["log_date", "days"]).join(dau, "log_date").select(
        "log_date", "days", "active", "dau", (F.col("dau") / F.col("active")).alias("stickiness"))
