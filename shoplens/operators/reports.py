"""Dashboard figures: metric tiles, hourly comparisons, maps and day-over-day change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.jsontext import hour_map as fold_hours
from shoplens.functions.timefmt import calendar_day, previous_day
from shoplens.operators.activity import hour_labels

# Metric tiles of the totals page: id, display name, in this order.
TILES = [("dau", "新增日活"), ("new_mid", "新增设备"), ("order_amount", "新增交易额")]

GMV_METRIC = "order_amount"
DAU_METRIC = "dau"


def _date(d: Column | str) -> Column:
    return F.lit(d) if isinstance(d, str) else d


def realtime_total(dau: DataFrame, first_dates: DataFrame, orders: DataFrame, date: Column | str) -> DataFrame:
    """Three tiles for one date: devices, new devices and order amount.

    ``first_dates`` holds each device's first launch date (``mid, first_date``).
    """
    d = _date(date)
    dau_v = dau.where(F.col("log_date") == d).agg(F.count(F.lit(1)).cast("double").alias("value"))
    new_v = first_dates.where(F.col("first_date") == d).agg(F.count(F.lit(1)).cast("double").alias("value"))
    gmv_v = orders.where(F.col("create_date") == d).agg(F.sum("total_amount").cast("double").alias("value"))
    parts = []
    for pos, ((tid, name), df) in enumerate(zip(TILES, [dau_v, new_v, gmv_v]), start=1):
        parts.append(df.select(F.lit(pos).alias("pos"), F.lit(tid).alias("id"), F.lit(name).alias("name"), "value"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def metric_series(metric: str, dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Hourly rows ``dt, hour, value`` of one metric: revenue for ``order_amount``, else devices."""
    if metric == GMV_METRIC:
        return orders.select(F.col("create_date").alias("dt"), F.col("create_hour").alias("hour"),
                             F.col("total_amount").alias("value"))
    return dau.select(F.col("log_date").alias("dt"), F.col("log_hour").alias("hour"),
                      F.lit(1).cast("decimal(18,2)").alias("value"))


def _hour_value(cond: Column) -> Column:
    # 0 when the hour has no rows; otherwise the exact sum as double (null if all null).
    return F.when(F.count(F.when(cond, 1)) == 0, F.lit(0.0)).otherwise(
        F.sum(F.when(cond, F.col("value"))).cast("double"))


def realtime_hours(metric: str, dau: DataFrame, orders: DataFrame, date: Column | str) -> DataFrame:
    """24 rows ``hour, today, yesterday`` for a metric and date.

    One scan of the two dates, grouped by hour with conditional sums, then laid on the
    fixed 24-hour grid so that empty hours read 0.
    """
    d = _date(date)
    prev = previous_day(d)
    hours = [f"{h:02d}" for h in range(24)]
    series = metric_series(metric, dau, orders).where(F.col("dt").isin(d, prev) & F.col("hour").isin(hours))
    # At most 24 rows after grouping, so broadcasting them to the grid is safe.
    by_hour = series.groupBy("hour").agg(F.lit(True).alias("found"), _hour_value(F.col("dt") == d).alias("today"),
                                        _hour_value(F.col("dt") == prev).alias("yesterday"))
    grid = dau.sparkSession.range(1).select(F.explode(hour_labels()).alias("hour"))
    return (grid.join(F.broadcast(by_hour), "hour", "left")
            .select("hour", F.when(F.col("found"), F.col("today")).otherwise(0.0).alias("today"),
                    F.when(F.col("found"), F.col("yesterday")).otherwise(0.0).alias("yesterday")))


def hourly_series(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """``metric, dt, hour, value`` for both metrics, one row per hour that has rows."""
    parts = []
    for metric in (DAU_METRIC, GMV_METRIC):
        s = metric_series(metric, dau, orders).groupBy("dt", "hour").agg(
            F.sum("value").cast("double").alias("value"))
        parts.append(s.select(F.lit(metric).alias("metric"), "dt", "hour", "value"))
    return parts[0].unionByName(parts[1])


def hourly_comparison_all_days(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """The today/yesterday comparison of both metrics for every date of the history.

    The grid of dates comes from the date range of the data, so its size grows with
    the span of days, never with row counts. Rows whose date is no calendar day are left out.
    An hour without rows reads 0; one whose amounts are all null reads null.
    """
    series = hourly_series(dau, orders).withColumn("day", calendar_day(F.col("dt"))).where("day is not null")
    span = series.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = (span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
            .select(F.col("d").cast("string").alias("dt"))
            .select("dt", F.explode(F.array(F.lit(DAU_METRIC), F.lit(GMV_METRIC))).alias("metric"))
            .select("metric", "dt", F.explode(hour_labels()).alias("hour")))
    value = F.struct("value")
    today = series.select("metric", "dt", "hour", value.alias("today"))
    yesterday = series.select("metric", F.date_add("day", 1).cast("string").alias("dt"), "hour", value.alias("yesterday"))

    def filled(side: str) -> Column:
        return F.when(F.col(side).isNull(), 0.0).otherwise(F.col(side)["value"]).alias(side)

    return (grid.join(today, ["metric", "dt", "hour"], "left")
            .join(yesterday, ["metric", "dt", "hour"], "left")
            .select("metric", "dt", "hour", filled("today"), filled("yesterday")))


def hour_maps(dau_hourly: DataFrame, gmv_hourly: DataFrame) -> DataFrame:
    """Per date, hour -> value maps of devices and of revenue."""
    d = dau_hourly.groupBy(F.col("log_date").alias("dt")).agg(
        fold_hours(F.col("log_hour"), F.col("devices")).alias("dau_hours"))
    g = gmv_hourly.groupBy(F.col("create_date").alias("dt")).agg(
        fold_hours(F.col("create_hour"), F.col("sum_amount")).alias("gmv_hours"))
    empty_dau = F.expr("cast(map() as map<string,bigint>)")
    empty_gmv = F.expr("cast(map() as map<string,double>)")
    return (d.join(g, "dt", "full")
            .select("dt", F.coalesce("dau_hours", empty_dau).alias("dau_hours"),
                    F.coalesce("gmv_hours", empty_gmv).alias("gmv_hours")))


def day_over_day(dau_total: DataFrame, new_devices: DataFrame, gmv_total: DataFrame) -> DataFrame:
    """Change of each metric against the previous calendar day.

    A self-join on the calendar day, so a gap in the dates gives no previous value.
    """
    vals = (dau_total.select(F.lit("dau").alias("metric"), F.col("log_date").alias("dt"),
                             F.col("dau").cast("double").alias("value"))
            .unionByName(new_devices.select(F.lit("new_mid").alias("metric"), F.col("log_date").alias("dt"),
                                            F.col("new_mid").cast("double").alias("value")))
            .unionByName(gmv_total.select(F.lit("order_amount").alias("metric"), F.col("create_date").alias("dt"),
                                          F.col("gmv").alias("value"))))
    prev = vals.select("metric", F.date_add(calendar_day(F.col("dt")), 1).cast("string").alias("dt"),
                       F.col("value").alias("previous"))
    out = vals.join(prev, ["metric", "dt"], "left")
    pct = F.when(F.col("previous").isNull() | (F.col("previous") == 0) | F.col("value").isNull(), None) \
        .otherwise(F.lit(100.0) * (F.col("value") - F.col("previous")) / F.col("previous"))
    return out.select("metric", "dt", "value", "previous", pct.alias("change_pct"))


def daily_kpis(dau_total: DataFrame, new_devices: DataFrame, activity: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per date with launches or orders: devices, new devices, launches, orders, revenue."""
    per_order_day = orders.groupBy(F.col("create_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("gmv"))
    launch_side = (activity.select(F.col("log_date").alias("dt"), "launches")
                   .join(dau_total.withColumnRenamed("log_date", "dt"), "dt", "left")
                   .join(new_devices.withColumnRenamed("log_date", "dt"), "dt", "left"))
    out = launch_side.join(per_order_day, "dt", "full")
    dau = F.coalesce("dau", F.lit(0)).cast("bigint")
    return out.select(
        "dt", dau.alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid"),
        F.coalesce("launches", F.lit(0)).cast("bigint").alias("launches"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "gmv",
        F.when((dau == 0) | F.col("gmv").isNull(), None).otherwise(F.col("gmv") / dau).alias("gmv_per_device"))


def dashboard_json(totals_by_date: DataFrame, comparison: DataFrame) -> DataFrame:
    """Per date, the JSON texts the dashboard pages read.

    ``totals`` is the array of tiles; ``dau_hours`` and ``order_amount_hours`` are
    objects ``{"yesterday": {hour: value}, "today": {hour: value}}`` over 24 hours.
    """
    tiles = (totals_by_date.groupBy("dt").agg(
        F.sort_array(F.collect_list(F.struct("pos", "id", "name", "value"))).alias("t"))
        .select("dt", F.to_json(F.transform("t", lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"),
                                                                      x["value"].alias("value")))).alias("totals")))
    hours = comparison.groupBy("metric", "dt").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "yesterday")))).alias("y"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("hour", "today")))).alias("t"))
    hours = hours.select("metric", "dt", F.to_json(F.struct(F.col("y").alias("yesterday"),
                                                            F.col("t").alias("today"))).alias("j"))
    pivot = hours.groupBy("dt").agg(
        F.max(F.when(F.col("metric") == DAU_METRIC, F.col("j"))).alias("dau_hours"),
        F.max(F.when(F.col("metric") == GMV_METRIC, F.col("j"))).alias("order_amount_hours"))
    return tiles.join(pivot, "dt", "full").select("dt", "totals", "dau_hours", "order_amount_hours")


def totals_all_days(dau_total: DataFrame, new_devices: DataFrame, gmv_total: DataFrame) -> DataFrame:
    """The three tiles for every date of the history: ``dt, pos, id, name, value``."""
    dates = (dau_total.select(F.col("log_date").alias("dt"))
             .unionByName(gmv_total.select(F.col("create_date").alias("dt"))).distinct())
    t = (dates.join(dau_total.withColumnRenamed("log_date", "dt"), "dt", "left")
         .join(new_devices.withColumnRenamed("log_date", "dt"), "dt", "left")
         .join(gmv_total.withColumnRenamed("create_date", "dt"), "dt", "left"))
    cols = [F.coalesce(F.col("dau").cast("double"), F.lit(0.0)),
            F.coalesce(F.col("new_mid").cast("double"), F.lit(0.0)),
            F.col("gmv")]
    tiles = F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(tid).alias("id"), F.lit(name).alias("name"),
                               c.alias("value")) for i, ((tid, name), c) in enumerate(zip(TILES, cols))])
    return t.select("dt", F.inline(tiles))


def date_figures(dau: DataFrame, orders: DataFrame, date: str) -> DataFrame:
    """``dt, metric, hour, value`` of one date: devices and revenue per hour, and for the whole day (null hour)."""
    parts = []
    for metric in (DAU_METRIC, GMV_METRIC):
        rows = metric_series(metric, dau, orders).where(F.col("dt") == date)
        per_hour = rows.groupBy("hour").agg(F.sum("value").cast("double").alias("value"))
        day = rows.agg(F.sum("value").cast("double").alias("value"), F.count(F.lit(1)).alias("n"))
        if metric == DAU_METRIC:
            day = day.withColumn("value", F.coalesce("value", F.lit(0.0)))
        parts += [per_hour.select(F.lit(metric).alias("metric"), "hour", "value"),
                  day.select(F.lit(metric).alias("metric"), F.lit(None).cast("string").alias("hour"), "value")]
    return reduce(DataFrame.unionByName, parts).select(F.lit(date).alias("dt"), "metric", "hour", "value")
