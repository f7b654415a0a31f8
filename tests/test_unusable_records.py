"""No single record stops a job: times without a date, text after the object, dates that can't be read."""

import pytest

from shoplens.operators import activity, ingest, reports, revenue
from tests.helpers import T0, action, launch, msg, rows, topic_df


def test_times_without_a_date_and_trailing_text_are_rejected(spark):
    good = '{"mid": "d1", "ts": %d, "extra": {"a": "}"}}' % T0
    msgs = topic_df(spark, [
        msg(0, launch("d1", "u1", T0 * 1_000_000)), msg(1, launch("d1", "u1", -10**18)), msg(2, good), msg(3, good + "\n "),
        msg(4, good + " tail"), msg(5, good + good), msg(6, '{"mid": "d1", "ts": 1} ]'), msg(7, '{"mid": "d1"}, {"ts": 1}')])
    assert rows(ingest.rejects(msgs, "launch"), "msg_offset", "reason") == [
        (0, "bad_time"), (1, "bad_time"), (4, "bad_json"), (5, "bad_json"), (6, "bad_json"), (7, "bad_json")]
    assert rows(ingest.startup_logs(msgs), "msg_offset") == [(2,), (3,)]
    actions = topic_df(spark, [msg(0, action("d1", "u1", "coupon", 10**18))])
    assert rows(ingest.rejects(actions, "action"), "reason") == [("bad_time",)]


@pytest.fixture
def tables(spark):
    """Made-up orders of two days, some with a date that can't be read or without an amount."""
    def order(i, created, amount):
        return msg(i, {"id": str(i), "create_time": created, "total_amount": amount})

    orders = topic_df(spark, [order(0, "2024-01-01 10:00:00", "5.00"), order(1, "soon 10:00", "7.00"), order(2, " 10:00:00", "1.00"),
                              order(3, "2024-01-02 11:00:00", "n/a"), order(4, "2024-13-45 11:00:00", "2.00")])
    logs = ingest.startup_logs(topic_df(spark, [msg(0, launch("d1", "u1", T0)), msg(1, launch("d2", "u1", T0 + 86_400_000))]))
    return activity.first_launch(logs), revenue.order_table(ingest.orders(orders))


def test_reports_leave_unreadable_dates_out(tables):
    dau, orders = tables
    grid = reports.hourly_comparison_all_days(dau, orders).collect()
    assert len(grid) == 2 * 2 * 24 and {r.dt for r in grid} == {"2024-01-01", "2024-01-02"}
    value = {(r.metric, r.dt, r.hour): (r.today, r.yesterday) for r in grid}
    assert value["order_amount", "2024-01-02", "11"] == (None, 0.0)  # an order without an amount, none the day before
    assert value["order_amount", "2024-01-02", "10"] == (0.0, 5.0)
    change = reports.day_over_day(activity.dau_total(dau), activity.new_devices(dau), revenue.gmv_total(orders)).collect()
    assert {(r.dt, r.previous) for r in change if r.metric == "order_amount"} >= {("soon", None), ("2024-01-02", 5.0)}


def test_an_hour_with_only_null_amounts_is_null(tables):
    dau, orders = tables
    hours = {r.hour: r.today for r in reports.realtime_hours("order_amount", dau, orders, "2024-01-02").collect()}
    assert hours["11"] is None and hours["10"] == 0.0 and len(hours) == 24
