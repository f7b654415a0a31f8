"""Small builders for hand-made topic records."""

from __future__ import annotations

import datetime as dt
import json

from shoplens.schemas import TOPIC_SCHEMA

T0 = 1_704_124_800_000  # 2024-01-01 16:00:00 UTC


def msg(offset: int, value, partition: int = 0, arrived_ms: int | None = None):
    text = value if isinstance(value, str) or value is None else json.dumps(value)
    ms = arrived_ms if arrived_ms is not None else T0 + offset
    return (offset, partition, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), text)


def topic_df(spark, records):
    return spark.createDataFrame(records, TOPIC_SCHEMA)


def action(mid, uid, evid, ts, itemid="i1"):
    return {"mid": mid, "uid": uid, "appid": "shop_app", "area": "a", "os": "ios", "type": "event",
            "evid": evid, "pgid": "p1", "npgid": "p2", "itemid": itemid, "ts": ts}


def launch(mid, uid, ts, **extra):
    base = {"mid": mid, "uid": uid, "appid": "shop_app", "area": "a", "os": "ios", "ch": "store",
            "type": "startup", "vs": "1.0", "ts": ts}
    base.update(extra)
    return base


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
