"""Named queries over a made-up shop of a few records, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from shoplens.plans import activity, alerting, changes, dashboard, feeds, revenue
from shoplens.schemas import BINLOG_SCHEMA
from tests.helpers import T0, action, launch, msg, rows, topic_df

HOUR, DAY = 3_600_000, 86_400_000
ONE, TWO = "2024-01-01", "2024-01-02"


def order(offset, order_id, user, province, created, amount):
    return msg(offset, {"id": order_id, "user_id": user, "province_id": province, "create_time": created, "total_amount": amount})


def change(seq, event, *images):
    when = dt.datetime.fromtimestamp(T0 / 1000, dt.timezone.utc)
    return (seq, "shop", "order_info", "ROWDATA", event, when, [(None, list(image.items())) for image in images])


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    repeated = msg(3, launch("d2", "u3", T0 + DAY), arrived_ms=T0 + DAY)
    tables = {
        "launch_msgs": topic_df(spark, [
            msg(0, launch("d1", "u1", T0)), msg(1, launch("d1", "u2", T0 + HOUR)), msg(2, launch("d2", "u1", T0), arrived_ms=T0 + DAY),
            repeated, repeated, msg(4, launch("d1", None, T0 + DAY, os="android"), arrived_ms=T0 + DAY), msg(5, "{"),
            msg(6, launch("d1", "u1", T0 + 2 * HOUR))]),
        "action_msgs": topic_df(spark, [
            msg(0, action("m1", "1", "coupon", T0, "i1")), msg(1, action("m1", "2", "coupon", T0 + 1000, "i1")),
            msg(2, action("m1", "3", "coupon", T0 + 2000, "i2")), msg(3, action("m1", "1", "addCart", T0 + HOUR, "i1")),
            msg(4, action("m2", "4", "clickItem", T0, "i1")), msg(5, action("m3", "1", "clickItem", T0 - 7 * HOUR, "1")),
            msg(6, action("m3", "2", "clickItem", T0, "1")), msg(7, action("m3", "1", "addCart", T0, "2"))]),
        "order_msgs": topic_df(spark, [
            order(0, "1", "1", "1", f"{ONE} 10:00:00", "10.00"), order(1, "2", "2", "9", f"{ONE} 10:30:00", "x"),
            order(2, "3", "1", "1", f"{TWO} 09:00:00", "4.50"), order(3, "1", "1", "1", f"{ONE} 10:00:00", "12.00"),
            order(4, "4", "77", None, f"{ONE} 11:00:00", "1.00")]),
        "binlog_entries": spark.createDataFrame([
            change(1, "INSERT", {"id": "1", "order_status": "1001", "total_amount": "5.00", "create_time": f"{ONE} 10:00:00"},
                   {"id": "2", "order_status": "1001", "total_amount": "6.00", "create_time": f"{ONE} 11:00:00"}),
            change(2, "UPDATE", {"id": "1", "order_status": "1002", "total_amount": "5.00", "create_time": f"{ONE} 10:00:00"}),
            change(2, "UPDATE", {"id": "1", "order_status": "1002", "total_amount": "5.00", "create_time": f"{ONE} 10:00:00"}),
            change(3, "INSERT", {"id": "3", "order_status": None})], BINLOG_SCHEMA),
        "shop_users": spark.createDataFrame([(1, dt.date(2000, 1, 2), "F", "2"), (2, None, "f", "x")],
                                            "id long, birthday date, gender string, user_level string"),
        "sku_catalog": spark.createDataFrame([(1, "Red shoe", 7), (2, "red hat", 8)], "id long, sku_name string, tm_id long"),
        "provinces": spark.createDataFrame([(1, "North")], "id long, name string"),
        "order_lines": spark.createDataFrame(
            [(i, o, s, Decimal("2.00"), n) for i, o, s, n in
             [(1, 1, 1, 150), (2, 2, 1, 1), (3, 4, 1, 1), (4, 9, 1, 1), (5, 3, 5, 1), (6, 3, 2, 2)]],
            "id long, order_id long, sku_id long, order_price decimal(10,2), sku_num long"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def result(df):
    return rows(df, *df.columns)


def expect(df, *wanted):
    assert result(df) == sorted(wanted, key=repr)


def test_launches(spark, shop):
    expect(activity.daily_activity(spark, shop), (ONE, 4, 2), (TWO, 2, 1))
    expect(activity.hourly_active(spark, shop), (ONE, "16", 2), (ONE, "17", 1), (ONE, "18", 1), (TWO, "16", 2))
    expect(activity.dau_by_channel(spark, shop), (ONE, "ios", "store", "1.0", 2), (TWO, "ios", "store", "1.0", 1),
           (TWO, "android", "store", "1.0", 1))
    expect(activity.late_arrivals(spark, shop), (0, 2, "d2", ONE, TWO, DAY))
    # Before offset 2, only the first device was seen, and only on the first day.
    assert rows(activity.unseen_devices(spark, shop, cutoff=2), "msg_offset") == [(2,), (3,), (4,)]
    assert rows(activity.unseen_devices_one_day(spark, shop, date=ONE, cutoff=2), "msg_offset") == [(2,)]


def test_dashboard_and_revenue(spark, shop):
    expect(dashboard.hour_map(spark, shop), (ONE, {"16": 2}, {"10": 12.0, "11": 1.0}), (TWO, {"16": 2}, {"09": 4.5}))
    expect(dashboard.daily_kpis(spark, shop), (ONE, 2, 2, 4, 3, 13.0, 6.5), (TWO, 2, 0, 2, 1, 4.5, 2.25))
    expect(revenue.province_gmv_daily(spark, shop), (ONE, "1", "North", 1, 12.0), (ONE, "9", None, 1, None),
           (ONE, None, None, 1, 1.0), (TWO, "1", "North", 1, 4.5))


def test_alert_reports(spark, shop):
    # The claims share the windows that end 3 to 300 s after the first of them: one alert in each of six minutes.
    expect(alerting.alert_daily_summary(spark, shop), (ONE, 6, 1, 3))
    expect(alerting.device_account_fanout(spark, shop), (ONE, "m1", 4, 3, 3, 0), (ONE, "m2", 1, 1, 0, 1), (ONE, "m3", 3, 2, 0, 2))
    expect(alerting.alerted_account_orders(spark, shop), (ONE, "1", 6, 1, 12.0), (ONE, "2", 6, 1, None), (ONE, "3", 6, 0, None))
    expect(alerting.abused_coupon_items(spark, shop), ("i1", 6, 1, 3, T0 + 57_000), ("i2", 6, 1, 3, T0 + 57_000))
    found = alerting.device_alert_lookup(spark, shop, "m1", ONE, ONE).collect()
    assert [r.ts - T0 for r in found] == [300_000, 297_000, 237_000, 177_000, 117_000, 57_000]
    assert alerting.device_alert_lookup(spark, shop, "m1", TWO, TWO).count() == 0


def test_change_log(spark, shop):
    first = '{"id":"1","order_status":"1001","total_amount":"5.00","create_time":"2024-01-01 10:00:00"}'
    second = '{"id":"2","order_status":"1001","total_amount":"6.00","create_time":"2024-01-01 11:00:00"}'
    expect(changes.cdc_messages(spark, shop), (1, 0, first), (1, 1, second), (3, 0, '{"id":"3"}'))
    images = changes.cdc_row_images(spark, shop)
    assert rows(images, "seq", "row_index", "event_type", "before_json", "after_json") == [
        (1, 0, "INSERT", None, first), (1, 1, "INSERT", None, second), (2, 0, "UPDATE", None, first.replace("1001", "1002")),
        (3, 0, "INSERT", None, '{"id":"3"}')]
    expect(changes.cdc_feed_summary(spark, shop), (ONE, "shop", "ROWDATA", "order_info", "INSERT", 2, 3),
           (ONE, "shop", "ROWDATA", "order_info", "UPDATE", 1, 1))
    assert rows(changes.cdc_order_load(spark, shop), "id", "order_status", "total_amount", "create_date", "create_hour") == [
        ("1", "1001", Decimal("5.00"), ONE, "10"), ("2", "1001", Decimal("6.00"), ONE, "11")]
    expect(changes.order_status_daily(spark, shop), (ONE, "1001", 1, 6.0), (ONE, "1002", 1, 5.0), (None, None, 1, None))


def test_feed_health(spark, shop):
    expect(feeds.topic_health(spark, shop), ("launch", ONE, 4, 4, 0, 1, 0), ("launch", TWO, 4, 3, 1, 0, 1),
           ("action", ONE, 8, 8, 0, 0, 0), ("order", ONE, 5, 5, 0, 0, 0))
