"""JSON text built from name/value pairs, and hour maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(text: Column) -> Column:
    """A JSON string literal (quoted and escaped) for a text column."""
    return _strip_brackets(F.to_json(F.array(text)))


def _strip_brackets(wrapped: Column) -> Column:
    # to_json of a one-element array gives '["..."]'; keep the quoted element.
    return F.regexp_replace(wrapped, r"^\[|\]$", "")


def pairs_to_json(pairs: Column) -> Column:
    """Compact JSON object of name/value pairs, in listed order, values as strings.

    Pairs whose value is null are left out; a null or empty image gives null.
    Repeated names are kept as they are listed.
    """
    kept = F.filter(pairs, lambda p: p["value"].isNotNull())
    members = F.transform(
        kept,
        lambda p: F.concat(json_string(p["name"]), F.lit(":"), json_string(p["value"])),
    )
    body = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return F.when(pairs.isNull() | (F.size(pairs) == 0), F.lit(None).cast("string")).otherwise(body)


def hour_map(hour: Column, value: Column) -> Column:
    """Aggregate: fold (hour, value) rows into an hour-ordered map."""
    entries = F.sort_array(F.collect_list(F.struct(hour.alias("key"), value.alias("value"))))
    return F.map_from_entries(entries)
