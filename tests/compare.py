"""Compare a Spark result with the reference SQL run in DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["launch_msgs", "action_msgs", "order_msgs", "binlog_entries", "shop_users", "sku_catalog",
          "order_lines", "provinces", "doc_writes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e9 else float(f"{f:.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"reference lacks columns {missing}; has {names}")
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    extra = list((spark_counter - duck_counter).elements())[:limit]
    lack = list((duck_counter - spark_counter).elements())[:limit]
    return (f"spark={sum(spark_counter.values())} reference={sum(duck_counter.values())}\n"
            f"only in spark: {extra}\nonly in reference: {lack}")
