"""Orders and tables kept from the change log, with made-up entries in several parts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.operators import ingest
from shoplens.plans import changes, streams
from shoplens.schemas import BINLOG_SCHEMA
from shoplens.streaming import order_feed
from tests.helpers import T0, msg, rows, topic_df


def at(seq):
    return dt.datetime.fromtimestamp(T0 / 1000 + seq, dt.timezone.utc)


def image(values):
    return None if values is None else [(k, v) for k, v in values.items()]


def entry(seq, event, *pairs, table="order_info"):
    return (seq, "shop", table, "ROWDATA", event, at(seq), [(image(b), image(a)) for b, a in pairs])


def log(spark, *entries):
    return spark.createDataFrame(list(entries), BINLOG_SCHEMA)


NEW = entry(1, "INSERT", (None, {"id": "1", "order_status": "1001", "total_amount": "5.00"}),
            (None, {"id": "2", "order_status": "1001", "total_amount": "x"}))
PAID = entry(2, "UPDATE", ({"id": "1"}, {"id": "1", "order_status": "1002", "total_amount": "5.00"}))
GONE = entry(3, "DELETE", ({"id": "2"}, None))


def test_mirror_follows_new_ids_deletes_and_reused_ids(spark, scratch):
    log_parts = [
        [entry(1, "INSERT", (None, {"id": "a", "x": "1"}), (None, {"id": "b", "x": None}), table="t")],
        [entry(2, "UPDATE", ({"id": "a"}, {"id": "c", "x": "2"}), table="t"),
         entry(3, "INSERT", (None, {"id": "a", "x": "3"}), table="u")],
        [entry(4, "DELETE", ({"id": "b"}, None), ({"id": "zz"}, None), table="t"),
         entry(5, "UPDATE", (None, {"id": "d"}), (None, {"x": "no id"}), table="t"),
         entry(6, None, (None, {"id": "e"}), table="t"), entry(7, "INSERT", (None, {"id": "f"}), table=None),
         entry(8, "INSERT", (None, {"id": "f"}), table="")],
    ]
    expected = [("", "f", '{"id":"f"}', 8), ("t", "c", '{"id":"c","x":"2"}', 2), ("t", "d", '{"id":"d"}', 5),
                ("u", "a", '{"id":"a","x":"3"}', 3)]
    for name, parts in {"in order": log_parts, "backwards": log_parts[::-1] + log_parts[:1]}.items():
        for part in parts:
            mirror = changes.merge_mirror(spark, log(spark, *part), f"{scratch}/{name}")
        assert rows(mirror, "table_name", "id", "row_json", "last_seq") == expected
        rejected = spark.read.parquet(f"{scratch}/{name}/rejects")
        assert set(rows(rejected, "seq", "row_index")) == {(5, 1), (7, 0)}


def test_unreadable_change_messages_are_told_apart(spark):
    good = {"seq": 1, "database": "shop", "rows": [{"after": [{"name": "id", "value": "1"}]}]}
    msgs = topic_df(spark, [msg(0, good), msg(1, "{broken"), msg(2, json.dumps(good) + " {}"), msg(3, {"database": "shop"}),
                            msg(4, None), msg(5, "[1]"), msg(6, {"seq": "x"})])
    found = {r.msg_offset: r.reason for r in ingest.change_entries(msgs).collect()}
    assert found == {0: None, 1: "bad_json", 2: "bad_json", 3: "missing_key", 4: "bad_json", 5: "bad_json", 6: "bad_json"}
    assert ingest.change_entries(msgs).where("reason is null").select(F.col("rows")[0]["after"][0]["value"]).first()[0] == "1"


def test_repeated_order_messages_count_once(spark, scratch):
    paths = order_feed.FeedPaths(topic=f"{scratch}/t", orders=f"{scratch}/o", checkpoint=f"{scratch}/c", rejects=f"{scratch}/r")
    assert order_feed.hourly_revenue(spark, paths).count() == 0

    def message(seq, order_id, created, amount):
        return (seq, 0, json.dumps({"id": order_id, "create_time": created, "total_amount": amount}))

    old, new = message(1, "1", "2024-01-01 10:00:00", "5.00"), message(3, "1", "2024-01-02 11:00:00", "7.50")
    other, empty = message(2, "2", "2024-01-02 11:30:00", None), message(4, "3", " 09:00", "x")
    for batch in ([new, other], [old, other], [empty, (5, 0, '{"id":"4"}')]):
        order_feed.load_batch(spark.createDataFrame(batch, "seq long, row_index int, value string"), paths)
    assert rows(order_feed.hourly_revenue(spark, paths), "create_date", "create_hour", "orders", "gmv") == [
        ("", "09", 1, None), ("2024-01-02", "11", 2, 7.5)]
    assert rows(spark.read.parquet(f"{paths.rejects}/orders"), "seq", "reason") == [(5, "bad_time")]
