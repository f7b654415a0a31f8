"""Dashboard figures on hand-made launches and orders."""

from pyspark.sql import functions as F

from shoplens.functions.timefmt import previous_day
from shoplens.operators import activity, ingest, reports, revenue
from tests.helpers import launch, msg, rows, topic_df

H = 3_600_000
D2 = 1_704_153_600_000  # 2024-01-02 00:00 UTC


def _inputs(spark):
    # Made-up launches and orders around 2024-01-02.
    launches = topic_df(spark, [
        msg(0, launch("d1", "u1", D2 + 9 * H)), msg(1, launch("d1", "u2", D2 + 8 * H)),
        msg(2, launch("d2", "u3", D2 - 14 * H)), msg(3, launch("d2", "u3", D2 + 1 * H)),
        msg(4, launch("d3", None, D2 + 23 * H)),
    ])
    orders = topic_df(spark, [
        msg(0, {"id": "1", "total_amount": "10.10", "create_time": "2024-01-02 08:00:00"}),
        msg(1, {"id": "2", "total_amount": "5", "create_time": "2024-01-01 08:30:00"}),
        msg(2, {"id": "1", "total_amount": "10.10", "create_time": "2024-01-02 08:00:00"}),
    ])
    logs = ingest.startup_logs(launches)
    return logs, activity.first_launch(logs), revenue.order_table(ingest.orders(orders))


def test_first_launch_keeps_earliest_of_the_day(spark):
    _, dau, _ = _inputs(spark)
    assert rows(dau, "log_date", "mid", "log_hour", "uid") == [
        ("2024-01-01", "d2", "10", "u3"), ("2024-01-02", "d1", "08", "u2"),
        ("2024-01-02", "d2", "01", "u3"), ("2024-01-02", "d3", "23", None)]


def test_hours_for_a_date_and_the_day_before(spark):
    logs, dau, orders = _inputs(spark)
    hours = {r.hour: (r.today, r.yesterday) for r in reports.realtime_hours("dau", dau, orders, "2024-01-02").collect()}
    assert len(hours) == 24 and hours["08"] == (1.0, 0.0) and hours["10"] == (0.0, 1.0)
    assert sum(t for t, _ in hours.values()) == 3.0
    gmv = {r.hour: (r.today, r.yesterday)
           for r in reports.realtime_hours("order_amount", dau, orders, "2024-01-02").collect()}
    assert gmv["08"] == (10.1, 5.0)
    empty = reports.realtime_hours("dau", dau, orders, "2030-01-01").collect()
    assert len(empty) == 24 and all(r.today == 0.0 and r.yesterday == 0.0 for r in empty)


def test_tiles_and_empty_day(spark):
    logs, dau, orders = _inputs(spark)
    firsts = activity.device_first_dates(logs)
    tiles = reports.realtime_total(dau, firsts, orders, "2024-01-02").orderBy("pos").collect()
    assert [(t.id, t.value) for t in tiles] == [("dau", 3.0), ("new_mid", 2.0), ("order_amount", 10.1)]
    tiles = reports.realtime_total(dau, firsts, orders, "2030-01-01").orderBy("pos").collect()
    assert [(t.id, t.value) for t in tiles] == [("dau", 0.0), ("new_mid", 0.0), ("order_amount", None)]


def test_previous_day_is_calendar_day(spark):
    df = spark.range(1).select(previous_day(F.lit("2024-03-01")).alias("d"), previous_day(F.lit("2023-03-01")).alias("e"))
    assert df.first() == ("2024-02-29", "2023-02-28")


def test_day_over_day_uses_calendar_days(spark):
    dau = spark.createDataFrame([("2024-01-01", 10), ("2024-01-02", 0), ("2024-01-04", 5)], "log_date string, dau long")
    new = spark.createDataFrame([], "log_date string, new_mid long")
    gmv = spark.createDataFrame([("2024-01-01", None), ("2024-01-02", 4.0)], "create_date string, gmv double")
    out = {(r.metric, r.dt): (r.previous, r.change_pct) for r in reports.day_over_day(dau, new, gmv).collect()}
    assert out[("dau", "2024-01-02")] == (10.0, -100.0)
    assert out[("dau", "2024-01-04")] == (None, None)   # 01-03 missing: no previous
    assert out[("order_amount", "2024-01-02")] == (None, None)


def test_cumulative_reaches_the_day_total(spark):
    _, dau, _ = _inputs(spark)
    cum = activity.dau_cumulative(activity.dau_hourly(dau))
    last = {r.log_date: r.cumulative for r in cum.where("log_hour = '23'").collect()}
    assert last == {"2024-01-01": 1, "2024-01-02": 3}
    assert cum.count() == 48
