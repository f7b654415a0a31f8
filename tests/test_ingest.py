from decimal import Decimal

from shoplens.operators import ingest
from tests.helpers import T0, action, launch, msg, rows, topic_df


def test_launch_validity_and_reasons(spark):
    # Made-up launch records, including broken and incomplete ones.
    recs = [
        msg(0, launch("mid_1", "7", T0)),
        msg(1, launch("mid_2", None, str(T0))),            # quoted ts is fine
        msg(2, '{"mid":"mid_3","uid":"1","ts":17'),         # cut-off JSON
        msg(3, launch("", "1", T0)),                       # empty device
        msg(4, {"uid": "1", "ts": T0}),                    # no device
        msg(5, launch("mid_4", "1", None)),                # null time
        msg(6, launch("mid_5", "1", "12:00")),             # malformed time
        msg(7, "[1, 2]"),                                  # not an object
        msg(8, None),                                      # no value
        msg(9, launch(" mid_1", "1", T0, extra={"x": 1})),  # leading blank kept, unknown field ignored
        msg(0, launch("mid_1", "7", T0)),                  # redelivered copy
    ]
    df = topic_df(spark, recs)
    good = ingest.startup_logs(df)
    assert rows(good, "msg_offset", "mid", "uid", "ts", "log_date", "log_hour") == [
        (0, "mid_1", "7", T0, "2024-01-01", "16"),
        (1, "mid_2", None, T0, "2024-01-01", "16"),
        (9, " mid_1", "1", T0, "2024-01-01", "16"),
    ]
    bad = ingest.rejects(df, "launch")
    assert rows(bad, "msg_offset", "reason") == [
        (2, "bad_json"), (3, "missing_key"), (4, "missing_key"), (5, "bad_time"), (6, "bad_time"),
        (7, "bad_json"), (8, "bad_json")]


def test_keys_and_times_of_other_json_types(spark):
    # Made-up records whose fields aren't the text or number that they should be.
    devices = [True, ["x"], {"a": 1}, 7, "7", "true", "[x]", "-5"]
    launches = topic_df(spark, [msg(i, launch(mid, "1", T0)) for i, mid in enumerate(devices)])
    assert rows(ingest.startup_logs(launches), "msg_offset", "mid") == [(3, "7"), (4, "7"), (5, "true"), (6, "[x]"), (7, "-5")]
    assert rows(ingest.rejects(launches, "launch"), "msg_offset", "reason") == [(i, "missing_key") for i in range(3)]
    actions = topic_df(spark, [msg(i, action(mid, "1", "share", T0)) for i, mid in enumerate(devices)])
    assert rows(ingest.event_logs(actions), "msg_offset") == [(4,), (5,), (6,), (7,)]

    times = ["-5", -5, "+5", "5", "5.0", True, [5], "", " 5"]
    launches = topic_df(spark, [msg(i, launch("m", "1", ts)) for i, ts in enumerate(times)])
    assert rows(ingest.startup_logs(launches), "msg_offset", "ts") == [(1, -5), (3, 5)]
    actions = topic_df(spark, [msg(i, action("m", "1", "share", ts)) for i, ts in enumerate(times)])
    assert rows(ingest.event_logs(actions), "msg_offset", "ts") == [(0, -5), (1, -5), (2, 5), (3, 5)]

    orders = topic_df(spark, [msg(0, _order(True, "1")), msg(1, _order(["x"], "1")), msg(2, _order("1", "1", create_time=["a b"])),
                              msg(3, _order("1", "1", create_time="[a b")), msg(4, _order("1", "1", create_time={"a": "b c"}))])
    assert rows(ingest.orders(orders), "msg_offset", "create_date") == [(3, "[a")]
    assert rows(ingest.rejects(orders, "order"), "msg_offset", "reason") == [
        (0, "missing_key"), (1, "missing_key"), (2, "bad_time"), (4, "bad_time")]


def test_zone_parameter(spark):
    df = topic_df(spark, [msg(0, launch("m", "u", 1704124800000))])
    assert rows(ingest.startup_logs(df, tz="Asia/Shanghai"), "log_date", "log_hour") == [("2024-01-02", "00")]
    assert rows(ingest.startup_logs(df), "log_date", "log_hour") == [("2024-01-01", "16")]


def _order(oid, amount, create_time="2024-01-02 09:15:00", **extra):
    base = {"id": oid, "province_id": "3", "user_id": "9", "total_amount": amount, "create_time": create_time,
            "order_status": "1001"}
    base.update(extra)
    return base


def test_orders_amounts_and_times(spark):
    # Made-up order messages with every value sent as text.
    recs = [
        msg(0, _order("1", "12.50")),
        msg(1, _order("2", "120")),
        msg(2, _order("3", "n/a")),
        msg(3, _order("4", "")),
        msg(4, _order("5", "7.25", create_time="2024-01-02")),   # no time part
        msg(5, _order(None, "1.00")),
        msg(6, _order(6, 3.5)),                                   # numbers read as their text
        msg(7, _order("8", "1.00", create_time=None)),
    ]
    df = topic_df(spark, recs)
    good = ingest.orders(df)
    assert rows(good, "id", "total_amount", "create_date", "create_hour") == [
        ("1", Decimal("12.50"), "2024-01-02", "09"),
        ("2", Decimal("120.00"), "2024-01-02", "09"),
        ("3", None, "2024-01-02", "09"),
        ("4", None, "2024-01-02", "09"),
        ("6", Decimal("3.50"), "2024-01-02", "09"),
    ]
    assert rows(ingest.rejects(df, "order"), "msg_offset", "reason") == [
        (4, "bad_time"), (5, "missing_key"), (7, "bad_time")]


def test_accepted_plus_rejected_equals_distinct(spark, data_root):
    from shoplens.sources import tables

    for kind in ("launch", "action", "order"):
        msgs = tables.topic(spark, f"{data_root}/odd", kind)
        parse = {"launch": ingest.startup_logs, "action": ingest.event_logs, "order": ingest.orders}[kind]
        distinct = msgs.select("msg_partition", "msg_offset").distinct().count()
        assert parse(msgs).count() + ingest.rejects(msgs, kind).count() == distinct
