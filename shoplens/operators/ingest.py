"""Topic records -> typed launch, action and order rows, with rejects kept apart.

Each topic record carries one JSON object in ``value``. Parsing reads every field as
text (a JSON number becomes its text), so quoted numbers and stray types never turn a
usable record into nulls. A record is rejected for the first reason that applies:
``bad_json`` (not a JSON object), ``missing_key`` (no device or order id) or
``bad_time`` (no usable time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timefmt import FIRST_MS, LAST_MS, epoch_date_hour, order_date_hour
from shoplens.schemas import ACTION_FIELDS, BINLOG_SCHEMA, LAUNCH_FIELDS, MONEY, ORDER_FIELDS

MSG_KEY = ["msg_partition", "msg_offset"]
_CORRUPT = "_corrupt_record"


def _text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields]
                        + [T.StructField(_CORRUPT, T.StringType())])


def _parse(msgs: DataFrame, fields: list[str]) -> DataFrame:
    """Parse each value once into a struct of text fields.

    The struct comes out of a one-element ``explode`` (a generator), so filters on
    fields derived from it stay above the parse instead of being rewritten into
    repeated ``from_json`` calls on the raw text.
    """
    j = F.from_json("value", _text_schema(fields), {"columnNameOfCorruptRecord": _CORRUPT})
    return msgs.withColumn("_j", F.explode(F.array(j)))


def _bad_json() -> Column:
    return F.col("value").isNull() | F.col("_j").isNull() | F.col("_j")[_CORRUPT].isNotNull() | _text_after_object()


def _text_after_object() -> Column:
    """Whether more than white space follows the object, which the parser doesn't look at.

    Nothing follows if the first closing brace is the last character. Otherwise the value must be one element as an array.
    """
    flat = F.instr("value", "}") == F.length(F.rtrim("value"))
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))), F.lit(0)) == 1
    return ~flat & ~(alone & F.col("value").rlike(r"\}\s*$"))


def _json_type(field: str) -> Column:
    """The type that a field of the value has in JSON, such as ``STRING``, ``BIGINT``, ``BOOLEAN`` or ``ARRAY<STRING>``."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), f"$.{field}", "variant"))


def _missing(field: str, numbers: bool = True) -> Column:
    """Whether a field holds no text, and no number where ``numbers`` count as their text.

    Only text that a value of another type could give is looked at in the JSON again.
    """
    text = F.col("_j")[field]
    doubtful = text.rlike(r"^(true$|false$|[\[{]" + ("" if numbers else r"|-?[0-9][0-9.eE+-]*$") + ")")
    other = F.coalesce(_json_type(field).rlike("^(BOOLEAN|ARRAY|OBJECT" + ("" if numbers else "|BIGINT|DECIMAL|DOUBLE") + ")"),
                       F.lit(False))
    return text.isNull() | (text == "") | F.when(doubtful, other).otherwise(False)


def _whole_ms(signed_text: bool) -> Column:
    """Epoch ms from a whole JSON number or a text of digits; null when it has no date.

    ``signed_text`` allows a sign in a text too.
    """
    text = F.col("_j.ts")
    ms = text.try_cast("bigint")
    if signed_text:
        whole = text.rlike(r"^[+-]?[0-9]+$")
    else:
        whole = text.rlike(r"^[0-9]+$") | F.when(text.rlike(r"^-[0-9]+$"), _json_type("ts") != "STRING").otherwise(False)
    return F.when(whole & ms.between(FIRST_MS, LAST_MS), ms)


def _event_rows(msgs: DataFrame, fields: list[str], tz: str) -> DataFrame:
    """Launches or actions. A launch's device may be a number, an action's time a text with a sign."""
    launch = fields == LAUNCH_FIELDS
    parsed = _parse(msgs, fields + ["ts"]).withColumn("_ts", _whole_ms(signed_text=not launch))
    reason = (F.when(_bad_json(), "bad_json")
              .when(_missing("mid", numbers=launch), "missing_key")
              .when(F.col("_ts").isNull(), "bad_time"))
    log_date, log_hour = epoch_date_hour(F.col("_ts"), tz)
    return parsed.select(
        *MSG_KEY, "arrived_at", "value", reason.alias("reason"),
        *[F.col("_j")[f].alias(f) for f in fields],
        F.col("_ts").alias("ts"), log_date.alias("log_date"), log_hour.alias("log_hour"),
    )


def _order_rows(msgs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or MSG_KEY + ["arrived_at"]
    parsed = _parse(msgs, ORDER_FIELDS)
    ct = F.col("_j.create_time")
    reason = (F.when(_bad_json(), "bad_json")
              .when(_missing("id"), "missing_key")
              .when(_missing("create_time") | (F.instr(ct, " ") == 0), "bad_time"))
    create_date, create_hour = order_date_hour(ct)
    cols = []
    for f in ORDER_FIELDS:
        c = F.col("_j")[f]
        cols.append((c.try_cast(MONEY) if f == "total_amount" else c).alias(f))
    return parsed.select(*keys, "value", reason.alias("reason"), *cols,
                         create_date.alias("create_date"), create_hour.alias("create_hour"))


def parse_orders(msgs: DataFrame, keys: list[str]) -> DataFrame:
    """Order messages with other key columns (e.g. change-log positions), valid or not.

    Returns ``keys``, ``value``, ``reason`` (null when valid), the order fields and
    ``create_date``/``create_hour``.
    """
    return _order_rows(msgs, keys)


def change_entries(msgs: DataFrame) -> DataFrame:
    """Messages of a change topic, each a JSON change entry, with the entry's fields.

    ``reason`` is null when the entry is readable, else ``bad_json`` or ``missing_key`` (no ``seq``).
    """
    schema = T.StructType(BINLOG_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
    j = F.from_json("value", schema, {"columnNameOfCorruptRecord": _CORRUPT})
    reason = F.when(_bad_json(), "bad_json").when(F.col("_j.seq").isNull(), "missing_key")
    return msgs.withColumn("_j", F.explode(F.array(j))).select(
        *MSG_KEY, "value", reason.alias("reason"), *[F.col("_j")[f].alias(f) for f in BINLOG_SCHEMA.fieldNames()])


def classify(msgs: DataFrame, kind: str, tz: str = "UTC") -> DataFrame:
    """Every record of a topic parsed once, with ``reason`` null when it is valid.

    Jobs that need both the valid rows and the rejects of one micro-batch persist
    this and derive both with :func:`valid_rows` and :func:`rejected_rows`.
    """
    if kind == "order":
        return _order_rows(msgs)
    return _event_rows(msgs, LAUNCH_FIELDS if kind == "launch" else ACTION_FIELDS, tz)


def valid_rows(rows: DataFrame, kind: str, extra: tuple[str, ...] = ()) -> DataFrame:
    cols = {"launch": LAUNCH_COLUMNS, "action": ACTION_COLUMNS, "order": ORDER_ROW_COLUMNS}[kind]
    return rows.where(F.col("reason").isNull()).select(*cols, *extra)


def rejected_rows(rows: DataFrame, kind: str) -> DataFrame:
    return (rows.where(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("topic"), *MSG_KEY, "value", "reason"))


def distinct_records(msgs: DataFrame) -> DataFrame:
    """One row per record: redelivered copies repeat the whole row of their
    ``(msg_partition, msg_offset)``, so a hash distinct over the raw columns
    collapses them before anything is parsed."""
    return msgs.select(*MSG_KEY, "arrived_at", "value").distinct()


def _finish(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.where(F.col("reason").isNull()).select(*columns)


LAUNCH_COLUMNS = MSG_KEY + LAUNCH_FIELDS + ["ts", "log_date", "log_hour"]
ACTION_COLUMNS = MSG_KEY + ACTION_FIELDS + ["ts", "log_date", "log_hour"]
ORDER_ROW_COLUMNS = MSG_KEY + ORDER_FIELDS + ["create_date", "create_hour"]


def startup_logs(msgs: DataFrame, tz: str = "UTC", dedup: bool = True,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid launches: one row per distinct record, with ``log_date``/``log_hour`` in ``tz``.

    ``dedup=False`` skips collapsing redelivered copies, for consumers whose result
    does not change under exact copies (first launch, distinct counts); it saves a
    shuffle of the whole topic.
    """
    msgs = distinct_records(msgs) if dedup else msgs
    return _finish(_event_rows(msgs, LAUNCH_FIELDS, tz), LAUNCH_COLUMNS + list(extra))


def event_logs(msgs: DataFrame, tz: str = "UTC", dedup: bool = True,
               extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid actions, keyed by device ``mid``; ``evid`` is kept as sent."""
    msgs = distinct_records(msgs) if dedup else msgs
    return _finish(_event_rows(msgs, ACTION_FIELDS, tz), ACTION_COLUMNS + list(extra))


def orders(msgs: DataFrame, dedup: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid order records: text fields as sent, ``total_amount`` as DECIMAL(18,2)."""
    msgs = distinct_records(msgs) if dedup else msgs
    return _finish(_order_rows(msgs), ORDER_ROW_COLUMNS + list(extra))


def rejects(msgs: DataFrame, kind: str) -> DataFrame:
    """Rejected records of one topic: ``topic, msg_partition, msg_offset, value, reason``."""
    return rejected_rows(classify(distinct_records(msgs), kind), kind)


def classified(msgs: DataFrame, kind: str) -> DataFrame:
    """Every record of a topic with its ``reason`` (null when valid) and event date."""
    if kind == "order":
        rows = _order_rows(msgs).withColumnRenamed("create_date", "event_date")
    else:
        rows = _event_rows(msgs, LAUNCH_FIELDS if kind == "launch" else ACTION_FIELDS, "UTC")
        rows = rows.withColumnRenamed("log_date", "event_date")
    return rows.select(*MSG_KEY, "arrived_at", "value", "reason", "event_date")
