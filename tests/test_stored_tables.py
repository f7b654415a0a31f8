"""The stored order table under moves, empty dates and interrupted batches; figures read from stored tables."""

import pytest

from shoplens.operators import activity, rings
from shoplens.plans import changes, streams
from shoplens.schemas import BINLOG_SCHEMA
from shoplens.streaming import jobs
from tests.helpers import T0, msg, rows, topic_df


def order(offset, order_id, created, amount="5.00"):
    return msg(offset, {"id": order_id, "create_time": created, "total_amount": amount})


@pytest.fixture
def paths(scratch):
    return jobs.OrderPaths(table=f"{scratch}/orders", checkpoint=f"{scratch}/cp", hourly=f"{scratch}/hourly")


def stored(spark, paths):
    orders = spark.read.schema(streams._ORDER_SCHEMA).parquet(paths.table).fillna("", ["create_date"])
    hourly = spark.read.schema("create_hour string, sum_amount double, create_date string").parquet(paths.hourly).fillna("", ["create_date"])
    return rows(orders, "id", "create_date"), rows(hourly, "create_date", "create_hour", "sum_amount")


def test_an_order_that_leaves_its_date_empty_is_stored_once(spark, paths):
    jobs.order_batch(topic_df(spark, [order(0, "1", "2024-01-01 10:00:00")]), paths)
    jobs.order_batch(topic_df(spark, [order(1, "1", "2024-01-02 11:00:00")]), paths)
    assert stored(spark, paths) == ([("1", "2024-01-02")], [("2024-01-02", "11", 5.0)])


def test_orders_with_an_empty_date_are_all_kept(spark, paths):
    for i in range(3):
        jobs.order_batch(topic_df(spark, [order(i, str(i), " 10:00:00")]), paths)
    assert stored(spark, paths) == ([("0", ""), ("1", ""), ("2", "")], [("", "10", 15.0)])


def test_hours_are_right_after_a_crash_between_the_writes(spark, paths, monkeypatch):
    jobs.order_batch(topic_df(spark, [order(0, "1", "2024-01-01 10:00:00"), order(1, "2", "2024-01-01 10:00:00")]), paths)
    moved = topic_df(spark, [order(2, "1", "2024-01-02 11:00:00")])
    with monkeypatch.context() as m:
        m.setattr(jobs, "refresh_gmv_hours", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.order_batch(moved, paths)
    jobs.order_batch(moved, paths)
    assert stored(spark, paths)[1] == [("2024-01-01", "10", 5.0), ("2024-01-02", "11", 5.0)]


def test_figures_of_a_date_read_only_that_date(spark, data_root):
    data = f"{data_root}/sf0.001"
    devices, orders = streams.run_dau(spark, data).table, streams.run_orders(spark, data).table
    figures = streams.stored_figures(spark, devices, orders, "2026-04-10")
    plan = figures._jdf.queryExecution().executedPlan().toString()
    assert "log_date#" in plan and plan.count("PartitionFilters: [isnotnull(") >= 4
    for metric in ("dau", "order_amount"):
        values = {r.hour: r.value for r in figures.where(figures.metric == metric).collect()}
        assert values.pop(None) == pytest.approx(sum(v or 0 for v in values.values())) and values


def test_a_long_chain_of_accounts_is_one_ring(spark, scratch):
    """Made-up claims; the two smallest accounts stand at opposite ends of the chain."""
    names = ["a0", *[f"b{i:03d}" for i in range(298)], "a1"]
    edges = [(u, f"d{i}") for i, pair in enumerate(zip(names, names[1:])) for u in pair]
    labels = rings.components(spark.createDataFrame(edges, "uid string, mid string"), scratch)
    assert {(r.uid, r.label) for r in labels.collect()} == {(u, "a0") for u in names}


def test_sessions_split_at_the_gap(spark):
    times = [("a", T0), ("a", T0 + 999), ("a", T0 + 1999), ("b", T0 + 5), ("a", T0 + 999)]
    found = activity.sessions(spark.createDataFrame(times, "mid string, ts bigint"), 1000)
    assert rows(found, "mid", "session_start", "session_end", "launches") == [("a", T0, T0 + 999, 3), ("a", T0 + 1999, T0 + 1999, 1), ("b", T0 + 5, T0 + 5, 1)]


def test_retention_counts_devices_on_the_day_they_return(spark):
    days = [("a", "2024-01-01"), ("a", "2024-01-04"), ("b", "2024-01-01"), ("c", "2024-01-04")]
    found = activity.retention(spark.createDataFrame(days, "mid string, log_date string"))
    assert rows(found, "first_date", "days", "devices", "cohort", "share") == [
        ("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 3, 1, 2, 0.5), ("2024-01-04", 0, 1, 1, 1.0)]


def test_order_load_sets_unusable_messages_apart(spark, scratch, monkeypatch):
    """Made-up change entries: an order, and one without a creation time."""
    def entry(seq, **fields):
        return (seq, "shop", "order_info", "ROWDATA", "INSERT", None, [(None, [(k, v) for k, v in fields.items()])])

    monkeypatch.setattr(changes, "run_folder", lambda *a: f"{scratch}/load")
    entries = [entry(1, id="1", create_time="2024-01-01 10:00:00"), entry(2, id="2"), entry(2, id="2")]
    spark.createDataFrame(entries, BINLOG_SCHEMA).write.parquet(f"{scratch}/binlog_entries.parquet")
    assert rows(changes.cdc_order_load(spark, scratch), "id", "create_date") == [("1", "2024-01-01")]
    assert rows(spark.read.parquet(f"{scratch}/load/rejects"), "seq", "reason") == [(2, "bad_time")]
