"""Record layouts of the shop's topics and tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of a launch message, in record order.
LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]

# Fields of an action message, in record order.
ACTION_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]

# Fields of an order message (and of an order_info row image), in record order.
ORDER_FIELDS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]

MONEY = T.DecimalType(18, 2)

TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

_PAIR = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

BINLOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("database", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", _PAIR),
        T.StructField("after", _PAIR),
    ]))),
])

# Columns of a first launch per device-day, as stored in the DAU table.
DAU_COLUMNS = ["log_date", "mid", "log_hour"] + LAUNCH_FIELDS[1:] + ["ts"]

# Columns of the order table.
ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]

# Columns of a coupon-abuse alert document.
ALERT_COLUMNS = ["doc_id", "mid", "uids", "item_ids", "events", "ts", "alert_date"]

# Columns of a sale-detail row.
SALE_COLUMNS = [
    "order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age", "user_level",
    "sku_price", "sku_name", "sku_tm_id", "sku_num", "province_id", "dt",
]
