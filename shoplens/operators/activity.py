"""Daily active devices and related launch metrics.

Input is the valid launches of :func:`shoplens.operators.ingest.startup_logs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.timefmt import date_label
from shoplens.schemas import DAU_COLUMNS

DEVICE_DAY = ["log_date", "mid"]
_PAYLOAD = [c for c in DAU_COLUMNS if c not in ("log_date", "mid", "ts")]


def first_launch(logs: DataFrame, order: tuple[str, ...] = ("ts", "msg_offset", "msg_partition"),
                 columns: list[str] = _PAYLOAD) -> DataFrame:
    """The earliest launch of each device on each day, whole or with the ``columns`` asked for.

    One aggregate per ``(log_date, mid)``: the minimum of a struct led by the ordering
    columns. The minimum is partial-aggregated before the shuffle, so a device that
    sends a third of all launches still sends one row per map task.
    Exact redelivered copies do not change the result.
    """
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in columns])).alias("_best")
    return (logs.groupBy(*DEVICE_DAY).agg(best)
            .select(*DEVICE_DAY, *[F.col("_best")[c].alias(c) for c in columns],
                    F.col("_best.ts").alias("ts")))


def unseen(logs: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose ``(log_date, mid)`` is absent from ``seen``.

    Each row is matched on its own date. The caller decides how the seen set
    travels: a size-checked broadcast (one day's set) or a shuffle on the key.
    """
    return logs.join(seen.select(*DEVICE_DAY).distinct(), DEVICE_DAY, "left_anti")


def dau_total(dau: DataFrame) -> DataFrame:
    """Devices per day from first-launch rows."""
    return dau.groupBy("log_date").agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(dau: DataFrame) -> DataFrame:
    """Devices per day and hour of their first launch."""
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices"))


def device_first_dates(logs: DataFrame) -> DataFrame:
    """Each device's first launch date over the whole history."""
    return logs.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def new_devices(logs: DataFrame) -> DataFrame:
    """Devices whose first launch ever falls on each date; 0 on dates with launches only."""
    firsts = device_first_dates(logs).groupBy(F.col("first_date").alias("log_date")).agg(
        F.count(F.lit(1)).alias("new_mid"))
    dates = logs.select("log_date").distinct()
    return (dates.join(firsts, "log_date", "left")
            .select("log_date", F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid")))


def daily_activity(records: DataFrame) -> DataFrame:
    """Launch count and first-seen accounts per day. ``records`` must be deduplicated."""
    launches = records.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"))
    firsts = (records.where(F.col("uid").isNotNull()).groupBy("uid")
              .agg(F.min("log_date").alias("log_date"))
              .groupBy("log_date").agg(F.count(F.lit(1)).alias("new_accounts")))
    return (launches.join(firsts, "log_date", "left")
            .select("log_date", "launches",
                    F.coalesce("new_accounts", F.lit(0)).cast("bigint").alias("new_accounts")))


def hour_labels() -> Column:
    """The array of 24 hour labels ``00``..``23``."""
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))


def dau_cumulative(hourly: DataFrame) -> DataFrame:
    """Running device total per date through hours 00..23."""
    grid = hourly.select("log_date").distinct().select("log_date", F.explode(hour_labels()).alias("log_hour"))
    filled = (grid.join(hourly, ["log_date", "log_hour"], "left")
              .select("log_date", "log_hour", F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices")))
    w = Window.partitionBy("log_date").orderBy("log_hour").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("cumulative", F.sum("devices").over(w).cast("bigint"))


def hourly_active(logs: DataFrame) -> DataFrame:
    """Distinct devices launching in each hour."""
    return (logs.select("log_date", "log_hour", "mid").distinct()
            .groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("active")))


def dau_by_channel(dau: DataFrame) -> DataFrame:
    """Devices per day by os, channel and version of their first launch."""
    return dau.groupBy("log_date", "os", "ch", "vs").agg(F.count(F.lit(1)).alias("devices"))


SKETCH_LG_K = 12  # 4096 registers: relative standard error about 1.6%


def hourly_sketches(logs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """A mergeable HyperLogLog sketch of devices per ``(log_date, log_hour)``."""
    return logs.groupBy("log_date", "log_hour").agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def hourly_active_approx(logs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct devices per hour from sketches."""
    return hourly_sketches(logs, lg_k).select(
        "log_date", "log_hour", F.hll_sketch_estimate("sketch").alias("active_est"))


def dau_approx(logs: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate daily devices by merging the hourly sketches of each date."""
    return (hourly_sketches(logs, lg_k).groupBy("log_date")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("dau_est")))


def late_launches(records: DataFrame) -> DataFrame:
    """Distinct launch records that arrived on a later UTC day than they happened."""
    from shoplens.functions.timefmt import instant_date

    arrival = instant_date(F.col("arrived_at"))
    return (records.withColumn("arrival_date", arrival)
            .where(F.col("arrival_date") > F.col("log_date"))
            .select("msg_partition", "msg_offset", "mid", "log_date", "arrival_date",
                    (F.unix_millis("arrived_at") - F.col("ts")).alias("lag_ms")))


def preview(dau: DataFrame, rows: int = 10) -> DataFrame:
    """At most ``rows`` device-days, in key order, for a person watching the job."""
    return dau.orderBy(*DEVICE_DAY).limit(rows)


def on_date(df: DataFrame, date_col: str, date: Column | str) -> DataFrame:
    d = F.lit(date) if isinstance(date, str) else date
    return df.where(F.col(date_col) == d)


def sessions(records: DataFrame, gap_ms: int) -> DataFrame:
    """Launches of one device in sessions: each less than ``gap_ms`` after the one before.

    ``records`` must be deduplicated. Midnight does not split a session; it belongs to the date it starts on.
    """
    # A session window still takes in a launch that comes exactly its gap later.
    window = F.session_window(F.timestamp_millis("ts"), f"{gap_ms - 1} milliseconds")
    return (records.groupBy("mid", window)
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("launches"))
            .select("mid", "session_start", "session_end", "launches", date_label(F.col("session_start")).alias("log_date")))


def retention(dau: DataFrame) -> DataFrame:
    """Devices active again a number of days after their first date, and their share of all first seen then.

    A device's active days are gathered in one row; there are as many as the history has days, at most.
    """
    devices = dau.groupBy("mid").agg(F.min("log_date").alias("first_date"), F.collect_set("log_date").alias("dates"))
    days = F.date_diff(F.to_date("date"), F.to_date("first_date")).alias("days")
    active = (devices.select("first_date", F.explode("dates").alias("date")).groupBy("first_date", days)
              .agg(F.count(F.lit(1)).alias("devices")))
    # Every device is active on its first date, so the row of day 0 counts them all.
    cohort = F.max(F.when(F.col("days") == 0, F.col("devices"))).over(Window.partitionBy("first_date"))
    return (active.withColumn("cohort", cohort)
            .select("first_date", "days", "devices", "cohort", (F.col("devices") / F.col("cohort")).alias("share")))
