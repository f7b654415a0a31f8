"""Date and hour labels, the previous day and alert ids, as column expressions.

All labels are computed from epoch milliseconds with integer arithmetic, so they do
not depend on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000
#: Times outside the years 1 to 9999, less a day for time zones, have no date label.
FIRST_MS, LAST_MS = -62_135_510_400_000, 253_402_214_400_000


def local_millis(ts_ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted by the offset of ``tz`` at that instant."""
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return ts_ms
    shifted = F.from_utc_timestamp(F.timestamp_millis(ts_ms), F.lit(tz))
    return F.unix_millis(shifted)


def date_label(ms: Column) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds taken as wall-clock time."""
    return F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int")).cast("string")


def hour_label(ms: Column) -> Column:
    """Two-digit hour of epoch milliseconds taken as wall-clock time."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("string"), 2, "0")


def epoch_date_hour(ts_ms: Column, tz: str = "UTC") -> tuple[Column, Column]:
    """Date and hour of an epoch-ms timestamp in ``tz``."""
    local = local_millis(ts_ms, tz)
    return date_label(local), hour_label(local)


def instant_date(ts: Column) -> Column:
    """UTC date of a TIMESTAMP column, whatever the session zone."""
    return date_label(F.unix_millis(ts))


def order_date_hour(create_time: Column) -> tuple[Column, Column]:
    """Date = text before the first space; hour = text after it up to the first colon."""
    date = F.substring_index(create_time, " ", 1)
    hour = F.regexp_extract(create_time, r"^[^ ]* ([^:]*)", 1)
    return date, hour


def calendar_day(date_text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` label; null for any other text."""
    return F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_text.try_cast("date"))


def previous_day(date_text: Column) -> Column:
    """The calendar day before a ``yyyy-MM-dd`` label; null for any other text."""
    return F.date_sub(calendar_day(date_text), 1).cast("string")


def alert_doc_id(mid: Column, ts_ms: Column) -> Column:
    """Device id followed directly by the epoch minute of ``ts_ms``."""
    return F.concat(mid, F.floor(ts_ms / MINUTE_MS).cast("bigint").cast("string"))



def order_time_ms(create_time: Column) -> Column:
    """Epoch ms of a ``yyyy-MM-dd HH:mm:ss`` text in UTC; null when it can't be read."""
    return F.unix_millis(F.try_to_timestamp(F.concat(create_time, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
