"""Coupon-abuse detection over sliding event-time windows.

A window is the half-open interval ``[win_end - length, win_end)`` with ``win_end`` a
multiple of ``slide``. The abuse rule flags a device window in which at least three
distinct accounts claimed coupons (``evid == 'coupon'``) and no item was clicked
(``evid == 'clickItem'``).

With a 5-minute window and a 3-second slide every action lies in 100 windows, so
copying each action into each window would multiply the data a hundredfold. Instead,
a device's actions are first summed up in *panes*, as long as windows slide: all actions
of a pane enter the windows together and leave them together. A range frame then gives
each pane those before it that share a window with it. What the windows hold changes
only where a pane enters or leaves, so evidence is computed once per such segment, and
windows are produced from the segments only where they are needed.

The frame is partitioned by device and a time bucket (an hour by default). Each
action is also copied into the next bucket when its windows reach into it, so results
are exact while a device that sends a large share of all actions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.functions.timefmt import MINUTE_MS, alert_doc_id, date_label

WINDOW_MS = 300_000
SLIDE_MS = 3_000
BUCKET_MS = 3_600_000
MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"

_ACTION_COLS = ["mid", "ts", "msg_offset", "msg_partition", "uid", "itemid", "evid"]


def _check(length_ms: int, slide_ms: int, bucket_ms: int) -> None:
    if length_ms % slide_ms or bucket_ms % slide_ms or bucket_ms % MINUTE_MS or bucket_ms < length_ms:
        raise ValueError("window length and bucket must be multiples of the slide; the bucket a "
                         "multiple of a minute and at least the window length")


def pane_evidence() -> list[Column]:
    """Aggregates over the actions of one device and pane: ``uids, item_ids, actions, clicked``.

    Redelivered copies of a record count once.
    """
    coupon = F.col("evid") == COUPON
    return [F.collect_set(F.when(coupon, F.col("uid"))).alias("uids"),
            F.collect_set(F.when(coupon, F.col("itemid"))).alias("item_ids"),
            F.collect_set(F.struct("ts", "msg_offset", "msg_partition", "evid")).alias("actions"),
            F.coalesce(F.max(F.col("evid") == CLICK), F.lit(False)).alias("clicked")]


def action_list(actions: str) -> Column:
    """The action ids of a pane in ``(ts, msg_offset)`` order."""
    return F.transform(F.filter(F.sort_array(actions), lambda e: e["evid"].isNotNull()), lambda e: e["evid"])


def unless_clicked(values: Column) -> Column:
    """What a pane holds, or nothing if it holds a click: no window with it can meet the abuse rule."""
    return F.when(F.col("clicked"), F.array().cast("array<string>")).otherwise(values)


def in_any(panes: Column, name: str) -> Column:
    """The distinct values that the panes hold under a name."""
    return F.array_distinct(F.flatten(F.transform(panes, lambda p: p[name])))


def segments(actions: DataFrame, length_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
             bucket_ms: int = BUCKET_MS, min_accounts: int = 0) -> DataFrame:
    """Per device, runs of consecutive windows that hold the same actions, at least one.

    Returns ``mid, bucket, seg_start, seg_end, uids, item_ids, events, n_actions,
    clicked``: the windows with ``win_end`` in ``[seg_start, seg_end)`` (step
    ``slide_ms``) all hold the same actions. ``events`` is the list of action ids in
    ``(ts, msg_offset)`` order; ``uids`` and ``item_ids`` are sorted and distinct.
    Redelivered copies of a record (same ``msg_partition, msg_offset``) count once.
    ``min_accounts`` is for callers that look only for windows without a click that hold
    so many coupon accounts: others may then be missing or lack a part of their evidence.
    """
    _check(length_ms, slide_ms, bucket_ms)
    L, S, B = length_ms, slide_ms, bucket_ms
    a = actions.select(*_ACTION_COLS).where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    a = a.withColumn("pos", F.col("ts") - F.pmod(F.col("ts"), F.lit(S)) + F.lit(S))

    # Each action, in every bucket whose windows it belongs to (one or two buckets).
    # One shuffle on (device, bucket) serves everything below.
    first_b = F.floor(F.col("pos") / B)
    last_b = F.floor((F.col("pos") + (L - S)) / B)
    ev = a.withColumn("bucket", F.explode(F.sequence(first_b, last_b))).repartition("mid", "bucket")
    panes = (ev.groupBy("mid", "bucket", "pos").agg(*pane_evidence())
             .select("mid", "bucket", "pos", "uids", "item_ids", action_list("actions").alias("events"),
                     F.size("actions").alias("n_actions"), "clicked"))

    order = Window.partitionBy("mid", "bucket").orderBy("pos")
    if min_accounts:
        # No window that is looked for holds a pane with a click, so only the click itself counts there.
        panes = panes.withColumns({c: unless_clicked(F.col(c)) for c in ("uids", "item_ids", "events")})
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        panes = panes.withColumn("_accounts", F.sum(F.size("uids")).over(whole)).where(F.col("_accounts") >= min_accounts)

    # From a pane's position to the next one, windows only lose panes.
    pane = F.struct("pos", "uids", "item_ids", "events", "n_actions", "clicked")
    runs = panes.select("mid", "bucket", "pos", F.lead("pos").over(order).alias("next"),
                        F.collect_list(pane).over(order.rangeBetween(-(L - 1), 0)).alias("panes"))
    bucket_end = (F.col("bucket") + 1) * B
    runs = runs.select("mid", "bucket", "panes", F.greatest("pos", F.col("bucket") * B).alias("start"),
                       F.least("next", bucket_end, F.col("pos") + L).alias("end")).where(F.col("start") < F.col("end"))
    leaving = F.filter(F.transform("panes", lambda p: p["pos"] + L), lambda at: (at > F.col("start")) & (at < F.col("end")))
    runs = runs.withColumn("leaving", leaving)
    parts = F.arrays_zip(F.concat(F.array("start"), "leaving").alias("seg_start"), F.concat("leaving", F.array("end")).alias("seg_end"))
    segs = runs.select("mid", "bucket", "panes", F.inline(parts).alias("seg_start", "seg_end"))
    segs = segs.withColumn("panes", F.filter("panes", lambda p: p["pos"] + L > F.col("seg_start")))
    held = F.col("panes")
    return segs.select(
        "mid", "bucket", "seg_start", "seg_end",
        F.sort_array(in_any(held, "uids")).alias("uids"), F.sort_array(in_any(held, "item_ids")).alias("item_ids"),
        F.flatten(F.transform(held, lambda p: p["events"])).alias("events"),
        F.aggregate(held, F.lit(0).cast("bigint"), lambda n, p: n + p["n_actions"]).alias("n_actions"),
        F.exists(held, lambda p: p["clicked"]).alias("clicked"),
    )


def _clip(segs: DataFrame, slide_ms: int, ends_after: int | None, ends_upto: int | None) -> DataFrame:
    """Keep only windows with ``ends_after < win_end <= ends_upto`` (bounds are multiples of the slide)."""
    start, end = F.col("seg_start"), F.col("seg_end")
    if ends_after is not None:
        start = F.greatest(start, F.lit(ends_after + slide_ms))
    if ends_upto is not None:
        end = F.least(end, F.lit(ends_upto + slide_ms))
    return segs.withColumn("seg_start", start).withColumn("seg_end", end).where(F.col("seg_start") < F.col("seg_end"))


def _windows(segs: DataFrame, slide_ms: int) -> DataFrame:
    ends = F.sequence(F.col("seg_start"), F.col("seg_end") - slide_ms, F.lit(slide_ms).cast("bigint"))
    return segs.withColumn("win_end", F.explode(ends))


def is_alerting(min_accounts: int = MIN_ACCOUNTS) -> Column:
    """The abuse rule on evidence columns."""
    return (F.size("uids") >= min_accounts) & ~F.col("clicked")


def device_evidence(actions: DataFrame, length_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                    bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Evidence of every device window holding at least one action."""
    segs = segments(actions, length_ms, slide_ms, bucket_ms)
    return _windows(segs, slide_ms).select(
        "mid", "win_end", "uids", "item_ids", "events", F.size("uids").alias("n_uids"), "clicked")


def alerting_windows(actions: DataFrame, length_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                     bucket_ms: int = BUCKET_MS, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Every device window that meets the abuse rule."""
    segs = segments(actions, length_ms, slide_ms, bucket_ms, min_accounts).where(is_alerting(min_accounts))
    return _windows(segs, slide_ms).select("mid", "win_end", "uids", "item_ids", "events")


def minute_alerts(alerting_segments: DataFrame, slide_ms: int = SLIDE_MS) -> DataFrame:
    """One alert per device and minute: the alerting window ending last in it.

    Works on segments, so a minute covered by one segment costs one row rather than
    twenty windows. Minutes never straddle buckets, so grouping by device, bucket and
    minute reuses the partitioning of the segments.
    """
    minutes = F.sequence(F.floor(F.col("seg_start") / MINUTE_MS),
                         F.floor((F.col("seg_end") - slide_ms) / MINUTE_MS))
    per_minute = alerting_segments.withColumn("minute", F.explode(minutes))
    minute_last = F.floor(((F.col("minute") + 1) * MINUTE_MS - 1) / slide_ms) * slide_ms
    per_minute = per_minute.withColumn("win_end", F.least(F.col("seg_end") - slide_ms, minute_last).cast("bigint"))
    best = (per_minute.groupBy("mid", "bucket", "minute")
            .agg(F.max_by(F.struct("win_end", "uids", "item_ids", "events"), F.col("win_end")).alias("a")))
    return alert_rows(best.select("mid", F.col("a.win_end").alias("win_end"), "a.uids", "a.item_ids", "a.events"))


def alert_rows(windows: DataFrame) -> DataFrame:
    """Alert documents from windows: ``doc_id, mid, uids, item_ids, events, ts, alert_date``."""
    return windows.select(
        alert_doc_id(F.col("mid"), F.col("win_end")).alias("doc_id"), "mid", "uids", "item_ids", "events",
        F.col("win_end").alias("ts"), date_label(F.col("win_end")).alias("alert_date"))


def coupon_alerts(actions: DataFrame, length_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS,
                  bucket_ms: int = BUCKET_MS, min_accounts: int = MIN_ACCOUNTS,
                  ends_after: int | None = None, ends_upto: int | None = None) -> DataFrame:
    """Alerts, one per device-minute, over windows ending in ``(ends_after, ends_upto]``."""
    segs = segments(actions, length_ms, slide_ms, bucket_ms, min_accounts).where(is_alerting(min_accounts))
    return minute_alerts(_clip(segs, slide_ms, ends_after, ends_upto), slide_ms)


def touched(minutes: DataFrame, actions: DataFrame, length_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Those of the device-minutes (rows with ``mid, minute``) whose windows hold any of the actions.

    An action names the range of its minutes, not each of them, so it is hardly ever more than one row.
    """
    block = 30
    first_end = F.col("ts") - F.pmod(F.col("ts"), F.lit(slide_ms)) + slide_ms
    spans = actions.select("mid", F.floor(first_end / MINUTE_MS).alias("_first"),
                           F.floor((first_end + (length_ms - slide_ms)) / MINUTE_MS).alias("_last"))
    spans = spans.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_first") / block), F.floor(F.col("_last") / block))))
    m, s = minutes.withColumn("_block", F.floor(F.col("minute") / block)).alias("m"), spans.alias("s")
    return m.join(s, (F.col("m.mid") == F.col("s.mid")) & (F.col("m._block") == F.col("s._block"))
                  & F.col("minute").between(F.col("_first"), F.col("_last")), "left_semi").drop("_block")


def near_actions(stored: DataFrame, actions: DataFrame, length_ms: int = WINDOW_MS) -> DataFrame:
    """Stored actions that share a device with one of ``actions`` and lie close enough to judge its minutes."""
    reach, block_ms = length_ms + MINUTE_MS, 6 * length_ms
    blocks = F.sequence(F.floor((F.col("ts") - reach) / block_ms), F.floor((F.col("ts") + reach) / block_ms))
    wanted = actions.select("mid", F.explode(blocks).alias("block"))
    return (stored.withColumn("block", F.floor(F.col("ts") / block_ms))
            .join(wanted, ["mid", "block"], "left_semi").drop("block"))


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Alerts, devices and distinct accounts per alert date."""
    base = alerts.groupBy("alert_date").agg(F.count(F.lit(1)).alias("alerts"),
                                            F.count_distinct("mid").alias("devices"))
    accounts = (alerts.select("alert_date", F.explode("uids").alias("uid")).distinct()
                .groupBy("alert_date").agg(F.count(F.lit(1)).alias("accounts")))
    return (base.join(accounts, "alert_date", "left")
            .select("alert_date", "alerts", "devices", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")))


def abused_items(alerts: DataFrame) -> DataFrame:
    """Items ranked by the alerts that list them, with devices, accounts and first alert time."""
    per_item = alerts.select("doc_id", "mid", "ts", "uids", F.explode(F.array_distinct("item_ids")).alias("itemid"))
    base = per_item.groupBy("itemid").agg(F.count(F.lit(1)).alias("alerts"),
                                          F.count_distinct("mid").alias("devices"),
                                          F.min("ts").alias("first_alert_ts"))
    accounts = (per_item.select("itemid", F.explode("uids").alias("uid")).distinct()
                .groupBy("itemid").agg(F.count(F.lit(1)).alias("accounts")))
    return (base.join(accounts, "itemid", "left")
            .select("itemid", "alerts", "devices", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    "first_alert_ts"))


def device_lookup(alerts: DataFrame, mid: str | Column, date_from: str, date_to: str) -> DataFrame:
    """Stored alerts of one device between two dates, newest first."""
    device = F.lit(mid) if isinstance(mid, str) else mid
    return (alerts.where((F.col("mid") == device) & F.col("alert_date").between(date_from, date_to))
            .orderBy(F.col("ts").desc(), F.col("doc_id")))


def account_orders(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per alert date and alerted account: alerts naming it, its orders that day and their amount."""
    named = (alerts.select("alert_date", F.explode(F.array_distinct("uids")).alias("uid"))
             .groupBy("alert_date", "uid").agg(F.count(F.lit(1)).alias("alerts")))
    placed = (orders.groupBy(F.col("create_date").alias("alert_date"), F.col("user_id").alias("uid"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("gmv")))
    return (named.join(placed, ["alert_date", "uid"], "left")
            .select("alert_date", "uid", "alerts", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    "gmv"))


def device_account_fanout(actions: DataFrame) -> DataFrame:
    """Per device and day: actions, distinct accounts, distinct coupon accounts and clicks."""
    return actions.groupBy("log_date", "mid").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("uid").alias("accounts"),
        F.count_distinct(F.when(F.col("evid") == COUPON, F.col("uid"))).alias("coupon_accounts"),
        F.count(F.when(F.col("evid") == CLICK, 1)).alias("clicks"))
