"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each statement runs over the stored tables registered as views under their own names
(``launch_msgs``, ``order_msgs``, ...). They are written independently of the Spark
operators, row by row and window by window where the Spark plan takes a shortcut,
so that tests can compare the two. Queries whose result depends on run-time choices
(approximate counts, previews, rings found by iteration) have none.
"""

from __future__ import annotations

# Shared building blocks ----------------------------------------------------------------------------

_PARSED = """
{name}_rows AS (
  SELECT msg_partition, msg_offset, arrived_at, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM (SELECT DISTINCT msg_partition, msg_offset, arrived_at, value FROM {table})
)"""

_EVENT_CLASSIFIED = """
{name}_c AS (
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json'
                 WHEN coalesce(j->>'mid', '') = '' OR json_type(j, '$.mid') NOT IN ({key_types}) THEN 'missing_key'
                 WHEN NOT coalesce(regexp_full_match(j->>'ts', CASE json_type(j, '$.ts') WHEN 'VARCHAR' THEN '{digits}'
                                                                                       ELSE '-?[0-9]+' END), false)
                      OR try_cast(j->>'ts' AS BIGINT) IS NULL THEN 'bad_time' END AS reason
  FROM {name}_rows
)"""

# A launch's device may be a number and its time text of digits; an action's device is text and its time may have a sign.
_NUMBERS = "'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE'"
_LAUNCH_RULES = {"key_types": f"'VARCHAR', {_NUMBERS}", "digits": "[0-9]+"}
_ACTION_RULES = {"key_types": "'VARCHAR'", "digits": "[+-]?[0-9]+"}

_LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
_ACTION_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
_ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                 "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                 "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]


def _fields(fields: list[str]) -> str:
    return ", ".join(f"j->>'{f}' AS {f}" for f in fields)


LAUNCHES = ("WITH" + _PARSED.format(name="launch", table="launch_msgs") + "," + _EVENT_CLASSIFIED.format(name="launch", **_LAUNCH_RULES)
            + """,
launches AS (
  SELECT msg_partition, msg_offset, arrived_at, """ + _fields(_LAUNCH_FIELDS) + """,
         CAST(j->>'ts' AS BIGINT) AS ts,
         strftime(epoch_ms(CAST(j->>'ts' AS BIGINT)), '%Y-%m-%d') AS log_date,
         strftime(epoch_ms(CAST(j->>'ts' AS BIGINT)), '%H') AS log_hour
  FROM launch_c WHERE reason IS NULL
),
dau AS (
  SELECT log_date, mid, log_hour, uid, appid, area, os, ch, type, vs, ts FROM launches
  QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_offset, msg_partition) = 1
)
""")

ACTIONS = ("WITH" + _PARSED.format(name="action", table="action_msgs") + "," + _EVENT_CLASSIFIED.format(name="action", **_ACTION_RULES)
           + """,
actions AS (
  SELECT msg_partition, msg_offset, """ + _fields(_ACTION_FIELDS) + """,
         CAST(j->>'ts' AS BIGINT) AS ts,
         strftime(epoch_ms(CAST(j->>'ts' AS BIGINT)), '%Y-%m-%d') AS log_date,
         strftime(epoch_ms(CAST(j->>'ts' AS BIGINT)), '%H') AS log_hour
  FROM action_c WHERE reason IS NULL
)
""")

_ORDER_CLASSIFIED = """
order_c AS (
  SELECT *, CASE WHEN j IS NULL THEN 'bad_json'
                 WHEN coalesce(j->>'id', '') = '' THEN 'missing_key'
                 WHEN j->>'create_time' IS NULL OR json_type(j, '$.create_time') <> 'VARCHAR' OR strpos(j->>'create_time', ' ') = 0 THEN 'bad_time' END AS reason
  FROM order_rows
)"""

_ORDER_COLS = ", ".join(
    (f"try_cast(j->>'{f}' AS DECIMAL(18,2)) AS {f}" if f == "total_amount" else f"j->>'{f}' AS {f}")
    for f in _ORDER_FIELDS)

ORDERS = ("WITH" + _PARSED.format(name="order", table="order_msgs") + "," + _ORDER_CLASSIFIED + """,
order_records AS (
  SELECT msg_partition, msg_offset, """ + _ORDER_COLS + """,
         split_part(j->>'create_time', ' ', 1) AS create_date,
         regexp_extract(j->>'create_time', '^[^ ]* ([^:]*)', 1) AS create_hour
  FROM order_c WHERE reason IS NULL
),
orders AS (
  SELECT * EXCLUDE (msg_partition, msg_offset) FROM order_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset DESC, msg_partition DESC) = 1
)
""")

# Both topics at once: the launch CTEs followed by the order CTEs.
LAUNCHES_AND_ORDERS = LAUNCHES.rstrip() + "," + ORDERS[len("WITH"):]

_ORDER_OUT = ", ".join(_ORDER_FIELDS) + ", create_date, create_hour"
_LAUNCH_OUT = "msg_partition, msg_offset, " + ", ".join(_LAUNCH_FIELDS) + ", ts, log_date, log_hour"
_ACTION_OUT = "msg_partition, msg_offset, " + ", ".join(_ACTION_FIELDS) + ", ts, log_date, log_hour"

# Ingestion -----------------------------------------------------------------------------------------

INGEST_STARTUP_LOG = LAUNCHES + f"SELECT {_LAUNCH_OUT} FROM launches"
INGEST_EVENT_LOG = ACTIONS + f"SELECT {_ACTION_OUT} FROM actions"
INGEST_ORDERS = ORDERS + f"SELECT msg_partition, msg_offset, {_ORDER_OUT} FROM order_records"

INGEST_REJECTS = ("WITH" + _PARSED.format(name="launch", table="launch_msgs") + ","
                  + _EVENT_CLASSIFIED.format(name="launch", **_LAUNCH_RULES) + ","
                  + _PARSED.format(name="action", table="action_msgs") + ","
                  + _EVENT_CLASSIFIED.format(name="action", **_ACTION_RULES) + ","
                  + _PARSED.format(name="order", table="order_msgs") + "," + _ORDER_CLASSIFIED + """
SELECT 'launch' AS topic, msg_partition, msg_offset, value, reason FROM launch_c WHERE reason IS NOT NULL
UNION ALL SELECT 'action', msg_partition, msg_offset, value, reason FROM action_c WHERE reason IS NOT NULL
UNION ALL SELECT 'order', msg_partition, msg_offset, value, reason FROM order_c WHERE reason IS NOT NULL""")

# Devices ----------------------------------------------------------------------------------------------

FIRST_LAUNCH = LAUNCHES + "SELECT * FROM dau"
DAU_TOTAL = LAUNCHES + "SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date"
DAU_HOURLY = LAUNCHES + "SELECT log_date, log_hour, count(*) AS devices FROM dau GROUP BY ALL"
NEW_DEVICES = LAUNCHES + """
SELECT d.log_date, CAST(count(f.mid) AS BIGINT) AS new_mid
FROM (SELECT DISTINCT log_date FROM launches) d
LEFT JOIN (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid) f ON f.first_date = d.log_date
GROUP BY d.log_date"""
DAILY_ACTIVITY = LAUNCHES + """
SELECT d.log_date, d.launches, CAST(count(f.uid) AS BIGINT) AS new_accounts
FROM (SELECT log_date, count(*) AS launches FROM launches GROUP BY log_date) d
LEFT JOIN (SELECT uid, min(log_date) AS first_date FROM launches WHERE uid IS NOT NULL GROUP BY uid) f
  ON f.first_date = d.log_date
GROUP BY d.log_date, d.launches"""
DAU_CUMULATIVE = LAUNCHES + """,
hourly AS (SELECT log_date, log_hour, count(*) AS devices FROM dau GROUP BY ALL),
grid AS (SELECT DISTINCT h.log_date, lpad(CAST(r.range AS VARCHAR), 2, '0') AS log_hour
         FROM hourly h, range(24) r)
SELECT g.log_date, g.log_hour, CAST(coalesce(h.devices, 0) AS BIGINT) AS devices,
       CAST(sum(coalesce(h.devices, 0)) OVER (PARTITION BY g.log_date ORDER BY g.log_hour) AS BIGINT) AS cumulative
FROM grid g LEFT JOIN hourly h USING (log_date, log_hour)"""
HOURLY_ACTIVE = LAUNCHES + "SELECT log_date, log_hour, count(DISTINCT mid) AS active FROM launches GROUP BY ALL"
DAU_BY_CHANNEL = LAUNCHES + "SELECT log_date, os, ch, vs, count(*) AS devices FROM dau GROUP BY ALL"
LATE_ARRIVALS = LAUNCHES + """
SELECT msg_partition, msg_offset, mid, log_date, strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS arrival_date,
       epoch_ms(arrived_at) - ts AS lag_ms
FROM launches WHERE strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d') > log_date"""
UNSEEN_DEVICES = LAUNCHES + """,
cut AS (SELECT floor((max(msg_offset) + min(msg_offset) + 1) / 2) AS c FROM launches),
seen AS (SELECT DISTINCT log_date, mid FROM launches WHERE msg_offset < (SELECT c FROM cut))
SELECT """ + _LAUNCH_OUT + """ FROM launches l
WHERE msg_offset >= (SELECT c FROM cut)
  AND NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = l.log_date AND s.mid = l.mid)"""
UNSEEN_DEVICES_ONE_DAY = LAUNCHES + """,
cut AS (SELECT floor((max(msg_offset) + min(msg_offset) + 1) / 2) AS c FROM launches),
day AS (SELECT max(log_date) AS d FROM launches WHERE msg_offset < (SELECT c FROM cut)),
seen AS (SELECT DISTINCT mid FROM launches WHERE msg_offset < (SELECT c FROM cut) AND log_date = (SELECT d FROM day))
SELECT """ + _LAUNCH_OUT + """ FROM launches l
WHERE msg_offset >= (SELECT c FROM cut) AND log_date = (SELECT d FROM day)
  AND mid NOT IN (SELECT mid FROM seen)"""

# Revenue ----------------------------------------------------------------------------------------------

GMV_TOTAL = ORDERS + "SELECT create_date, CAST(sum(total_amount) AS DOUBLE) AS gmv FROM orders GROUP BY ALL"
GMV_HOURLY = ORDERS + """
SELECT create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) AS sum_amount FROM orders GROUP BY ALL"""
PROVINCE_GMV_DAILY = ORDERS + """
SELECT o.create_date, o.province_id, p.name AS province_name, count(*) AS orders,
       CAST(sum(o.total_amount) AS DOUBLE) AS gmv
FROM orders o LEFT JOIN provinces p ON CAST(p.id AS VARCHAR) = o.province_id
GROUP BY ALL"""
ORDER_STREAM = ORDERS + f"SELECT {_ORDER_OUT} FROM orders"

# Dashboard --------------------------------------------------------------------------------------------

_LATEST = "(SELECT max(d) FROM (SELECT log_date AS d FROM launches UNION ALL SELECT create_date FROM order_records))"

REALTIME_TOTAL = LAUNCHES_AND_ORDERS + f"""
SELECT 1 AS pos, 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(*) FROM dau WHERE log_date = {_LATEST}) AS DOUBLE) AS value
UNION ALL SELECT 2, 'new_mid', '新增设备',
       CAST((SELECT count(*) FROM (SELECT mid, min(log_date) AS f FROM launches GROUP BY mid) WHERE f = {_LATEST}) AS DOUBLE)
UNION ALL SELECT 3, 'order_amount', '新增交易额',
       (SELECT CAST(sum(total_amount) AS DOUBLE) FROM orders WHERE create_date = {_LATEST})"""

_HOURS_GRID = "(SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS hour FROM range(24))"


def _realtime_hours(series: str) -> str:
    return LAUNCHES_AND_ORDERS + f""",
series AS ({series}),
d AS (SELECT {_LATEST} AS today, strftime(CAST({_LATEST} AS DATE) - 1, '%Y-%m-%d') AS yesterday),
agg AS (
  SELECT hour,
         CASE WHEN count(*) FILTER (WHERE dt = (SELECT today FROM d)) = 0 THEN 0.0
              ELSE CAST(sum(value) FILTER (WHERE dt = (SELECT today FROM d)) AS DOUBLE) END AS today,
         CASE WHEN count(*) FILTER (WHERE dt = (SELECT yesterday FROM d)) = 0 THEN 0.0
              ELSE CAST(sum(value) FILTER (WHERE dt = (SELECT yesterday FROM d)) AS DOUBLE) END AS yesterday
  FROM series GROUP BY hour
)
SELECT g.hour, coalesce(a.today, 0.0) AS today, coalesce(a.yesterday, 0.0) AS yesterday
FROM {_HOURS_GRID} g LEFT JOIN agg a USING (hour)"""


_DAU_SERIES = "SELECT log_date AS dt, log_hour AS hour, CAST(1 AS DECIMAL(18,2)) AS value FROM dau"
_GMV_SERIES = "SELECT create_date AS dt, create_hour AS hour, total_amount AS value FROM orders"

REALTIME_HOURS = _realtime_hours(_DAU_SERIES)
REALTIME_HOURS_REVENUE = _realtime_hours(_GMV_SERIES)

HOURLY_COMPARISON_ALL_DAYS = LAUNCHES_AND_ORDERS + f""",
series AS (
  SELECT 'dau' AS metric, dt, hour, CAST(sum(value) AS DOUBLE) AS value FROM ({_DAU_SERIES}) GROUP BY ALL
  UNION ALL
  SELECT 'order_amount', dt, hour, CAST(sum(value) AS DOUBLE) FROM ({_GMV_SERIES}) GROUP BY ALL
),
dates AS (
  SELECT strftime(CAST(x AS DATE), '%Y-%m-%d') AS dt
  FROM (SELECT unnest(generate_series(CAST(min(dt) AS DATE), CAST(max(dt) AS DATE), INTERVAL 1 DAY)) AS x FROM series)
),
grid AS (SELECT m.metric, d.dt, h.hour FROM (VALUES ('dau'), ('order_amount')) m(metric), dates d, {_HOURS_GRID} h)
SELECT g.metric, g.dt, g.hour, CASE WHEN t.hour IS NULL THEN 0.0 ELSE t.value END AS today,
       CASE WHEN y.hour IS NULL THEN 0.0 ELSE y.value END AS yesterday
FROM grid g
LEFT JOIN series t ON t.metric = g.metric AND t.dt = g.dt AND t.hour = g.hour
LEFT JOIN series y ON y.metric = g.metric AND y.hour = g.hour
                   AND y.dt = strftime(CAST(g.dt AS DATE) - 1, '%Y-%m-%d')"""

_DAILY = """,
dau_total AS (SELECT log_date AS dt, count(*) AS dau FROM dau GROUP BY ALL),
new_devices AS (
  SELECT d.log_date AS dt, count(f.mid) AS new_mid
  FROM (SELECT DISTINCT log_date FROM launches) d
  LEFT JOIN (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid) f ON f.first_date = d.log_date
  GROUP BY ALL),
gmv_total AS (SELECT create_date AS dt, CAST(sum(total_amount) AS DOUBLE) AS gmv, count(*) AS orders
              FROM orders GROUP BY ALL)"""

DAY_OVER_DAY = LAUNCHES_AND_ORDERS + _DAILY + """,
vals AS (
  SELECT 'dau' AS metric, dt, CAST(dau AS DOUBLE) AS value FROM dau_total
  UNION ALL SELECT 'new_mid', dt, CAST(new_mid AS DOUBLE) FROM new_devices
  UNION ALL SELECT 'order_amount', dt, gmv FROM gmv_total
)
SELECT v.metric, v.dt, v.value, p.value AS previous,
       CASE WHEN p.value IS NULL OR p.value = 0 OR v.value IS NULL THEN NULL
            ELSE 100.0 * (v.value - p.value) / p.value END AS change_pct
FROM vals v LEFT JOIN vals p
  ON p.metric = v.metric AND p.dt = strftime(CAST(v.dt AS DATE) - 1, '%Y-%m-%d')"""

DAILY_KPIS = LAUNCHES_AND_ORDERS + _DAILY + """,
launch_days AS (SELECT log_date AS dt, count(*) AS launches FROM launches GROUP BY ALL),
dates AS (SELECT dt FROM launch_days UNION SELECT dt FROM gmv_total)
SELECT d.dt, CAST(coalesce(a.dau, 0) AS BIGINT) AS dau, CAST(coalesce(n.new_mid, 0) AS BIGINT) AS new_mid,
       CAST(coalesce(l.launches, 0) AS BIGINT) AS launches, CAST(coalesce(g.orders, 0) AS BIGINT) AS orders,
       g.gmv, CASE WHEN coalesce(a.dau, 0) = 0 OR g.gmv IS NULL THEN NULL ELSE g.gmv / a.dau END AS gmv_per_device
FROM dates d LEFT JOIN dau_total a USING (dt) LEFT JOIN new_devices n USING (dt)
LEFT JOIN launch_days l USING (dt) LEFT JOIN gmv_total g USING (dt)"""

# Alerts: stated window by window (every window end of every action) ----------------------------------


def _window_evidence(slide_ms: int) -> str:
    return ACTIONS + f""",
ends AS (
  SELECT DISTINCT mid, ts - (ts % {slide_ms} + {slide_ms}) % {slide_ms} + {slide_ms} * k AS win_end
  FROM actions, range(1, {300000 // slide_ms} + 1) r(k)
),
ev AS (
  SELECT e.mid, e.win_end,
         list_sort(list_distinct(list(a.uid) FILTER (WHERE a.evid = 'coupon' AND a.uid IS NOT NULL))) AS uids,
         list_sort(list_distinct(list(a.itemid) FILTER (WHERE a.evid = 'coupon' AND a.itemid IS NOT NULL))) AS item_ids,
         list(a.evid ORDER BY a.ts, a.msg_offset, a.msg_partition) FILTER (WHERE a.evid IS NOT NULL) AS events,
         coalesce(bool_or(a.evid = 'clickItem'), false) AS clicked
  FROM ends e JOIN actions a ON a.mid = e.mid AND a.ts >= e.win_end - 300000 AND a.ts < e.win_end
  GROUP BY e.mid, e.win_end
),
evidence AS (
  SELECT mid, win_end, coalesce(uids, []) AS uids, coalesce(item_ids, []) AS item_ids,
         coalesce(events, []) AS events, clicked FROM ev
),
alerting AS (SELECT * FROM evidence WHERE len(uids) >= 3 AND NOT clicked),
alerts AS (
  SELECT mid || CAST(win_end // 60000 AS VARCHAR) AS doc_id, mid, uids, item_ids, events, win_end AS ts,
         strftime(epoch_ms(win_end), '%Y-%m-%d') AS alert_date
  FROM alerting QUALIFY row_number() OVER (PARTITION BY mid, win_end // 60000 ORDER BY win_end DESC) = 1
)
"""


ALERTS = _window_evidence(3000)
DEVICE_EVIDENCE = ALERTS + "SELECT mid, win_end, uids, item_ids, events, CAST(len(uids) AS INTEGER) AS n_uids, clicked FROM evidence"
ALERTING_WINDOWS = ALERTS + "SELECT mid, win_end, uids, item_ids, events FROM alerting"
COUPON_ALERTS = ALERTS + "SELECT * FROM alerts"
COUPON_ALERTS_MINUTE_SLIDE = _window_evidence(60000) + "SELECT * FROM alerts"
ALERT_DAILY_SUMMARY = ALERTS + """
SELECT a.alert_date, a.alerts, a.devices, coalesce(u.accounts, 0) AS accounts
FROM (SELECT alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices FROM alerts GROUP BY ALL) a
LEFT JOIN (SELECT alert_date, count(DISTINCT uid) AS accounts
           FROM (SELECT alert_date, unnest(uids) AS uid FROM alerts) GROUP BY ALL) u USING (alert_date)"""
ABUSED_COUPON_ITEMS = ALERTS + """,
per_item AS (SELECT DISTINCT doc_id, mid, ts, uids, unnest(item_ids) AS itemid FROM alerts)
SELECT p.itemid, count(*) AS alerts, count(DISTINCT mid) AS devices,
       coalesce((SELECT count(DISTINCT u) FROM (SELECT unnest(q.uids) AS u FROM per_item q WHERE q.itemid = p.itemid)), 0)
         AS accounts,
       min(ts) AS first_alert_ts
FROM per_item p GROUP BY p.itemid"""
DEVICE_ALERT_LOOKUP = ALERTS + """
SELECT * FROM alerts
WHERE mid = (SELECT mid FROM alerts GROUP BY mid ORDER BY count(*) DESC, mid LIMIT 1)
ORDER BY ts DESC"""
DEVICE_ACCOUNT_FANOUT = ACTIONS + """
SELECT log_date, mid, count(*) AS actions, count(DISTINCT uid) AS accounts,
       count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
       count(*) FILTER (WHERE evid = 'clickItem') AS clicks
FROM actions GROUP BY ALL"""
ALERTED_ACCOUNT_ORDERS = ALERTS.rstrip() + "," + ORDERS[len("WITH"):] + """,
named AS (SELECT alert_date, uid, count(*) AS alerts
          FROM (SELECT alert_date, doc_id, unnest(list_distinct(uids)) AS uid FROM alerts) GROUP BY ALL)
SELECT n.alert_date, n.uid, n.alerts, count(o.id) AS orders, CAST(sum(o.total_amount) AS DOUBLE) AS gmv
FROM named n LEFT JOIN orders o ON o.user_id = n.uid AND o.create_date = n.alert_date
GROUP BY n.alert_date, n.uid, n.alerts"""

# Change log ---------------------------------------------------------------------------------------------

_ENTRIES = "WITH entries AS (SELECT DISTINCT ON (seq) * FROM binlog_entries ORDER BY seq)\n"


def _json_of(image: str) -> str:
    pairs = f"list_filter({image}, lambda p: p.value IS NOT NULL)"
    members = f"list_transform({pairs}, lambda p: to_json(p.name) || ':' || to_json(p.value))"
    return (f"CASE WHEN {image} IS NULL OR len({image}) = 0 THEN NULL "
            f"ELSE '{{' || array_to_string({members}, ',') || '}}' END")


_ROWS = """,
row_changes AS (
  SELECT seq, database, table_name, event_type, entry_type, executed_at,
         generate_subscripts(rows, 1) - 1 AS row_index, unnest(rows) AS r
  FROM entries
)
"""

CDC_ROW_IMAGES = _ENTRIES.rstrip() + _ROWS + f"""
SELECT seq, CAST(row_index AS INTEGER) AS row_index, database, table_name, event_type, executed_at,
       {_json_of('r.before')} AS before_json, {_json_of('r.after')} AS after_json
FROM row_changes WHERE entry_type = 'ROWDATA'"""

CDC_FEED_SUMMARY = _ENTRIES + """
SELECT strftime(executed_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS change_date, database, entry_type, table_name,
       event_type, count(*) AS entries, CAST(sum(coalesce(len(rows), 0)) AS BIGINT) AS changed_rows
FROM entries GROUP BY ALL"""

CDC_MESSAGES = _ENTRIES.rstrip() + _ROWS + f"""
SELECT seq, CAST(row_index AS INTEGER) AS row_index, {_json_of('r.after')} AS value
FROM row_changes
WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name = 'order_info' AND event_type = 'INSERT'"""


def _image_value(image: str, name: str) -> str:
    return f"(list_filter({image}, lambda p: p.name = '{name}'))[1].value"


CDC_CURRENT_ORDERS = _ENTRIES.rstrip() + _ROWS + """,
changes AS (
  SELECT seq, row_index, event_type = 'DELETE' AS deleted,
         CASE WHEN event_type = 'DELETE' THEN r.before ELSE r.after END AS image
  FROM row_changes
  WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name = 'order_info'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
keyed AS (
  SELECT seq, row_index, deleted, """ + ", ".join(
    f"{_image_value('image', f)} AS {f}" for f in
    ["id", "order_status", "user_id", "province_id", "total_amount", "create_time", "operate_time"]) + """
  FROM changes
)
SELECT id, order_status, user_id, province_id, try_cast(total_amount AS DECIMAL(18,2)) AS total_amount,
       create_time, operate_time, seq AS last_seq
FROM keyed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) = 1 AND NOT deleted"""

ORDER_HISTORY = _ENTRIES.rstrip() + _ROWS + f""",
changes AS (
  SELECT seq, row_index, executed_at, event_type,
         CASE WHEN event_type = 'DELETE' THEN r.before ELSE r.after END AS image
  FROM row_changes
  WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name = 'order_info'
    AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
timed AS (
  SELECT *, {_image_value('image', 'id')} AS id,
         lead(executed_at) OVER (PARTITION BY {_image_value('image', 'id')} ORDER BY seq, row_index) AS valid_to
  FROM changes
)
SELECT id, seq, CAST(row_index AS INTEGER) AS row_index, {_image_value('image', 'order_status')} AS order_status,
       try_cast({_image_value('image', 'total_amount')} AS DECIMAL(18,2)) AS total_amount,
       {_image_value('image', 'operate_time')} AS operate_time, executed_at AS valid_from, valid_to
FROM timed WHERE id IS NOT NULL AND event_type <> 'DELETE'"""

# A row of the copy is the last image set for its id, unless a later change removed it or moved it to another id.
SHOP_MIRROR = _ENTRIES.rstrip() + _ROWS + f""",
changes AS (
  SELECT seq, row_index, table_name, event_type, {_image_value('r.before', 'id')} AS old_id,
         {_image_value('r.after', 'id')} AS new_id, {_json_of('r.after')} AS row_json
  FROM row_changes
  WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name IS NOT NULL
),
sets AS (
  SELECT table_name, new_id AS id, row_json, seq, row_index FROM changes
  WHERE event_type IN ('INSERT', 'UPDATE') AND new_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, new_id ORDER BY seq DESC, row_index DESC) = 1
)
SELECT table_name, id, row_json, seq AS last_seq FROM sets s
WHERE NOT EXISTS (
  SELECT 1 FROM changes c
  WHERE c.table_name = s.table_name AND c.old_id = s.id AND (c.seq, c.row_index) > (s.seq, s.row_index)
    AND (c.event_type = 'DELETE' OR (c.event_type = 'UPDATE' AND c.new_id <> c.old_id)))"""

CDC_ORDER_LOAD = CDC_MESSAGES.replace("\nSELECT seq, CAST(row_index", "\n, msgs AS (SELECT seq, CAST(row_index", 1) \
    .replace("AND event_type = 'INSERT'", "AND event_type = 'INSERT')", 1) + """
SELECT """ + _ORDER_OUT + """ FROM (
  SELECT seq, row_index, """ + _ORDER_COLS + """,
         split_part(j->>'create_time', ' ', 1) AS create_date,
         regexp_extract(j->>'create_time', '^[^ ]* ([^:]*)', 1) AS create_hour
  FROM (SELECT seq, row_index, value AS j FROM msgs)
  WHERE coalesce(j->>'id', '') <> '' AND j->>'create_time' IS NOT NULL AND strpos(j->>'create_time', ' ') > 0
  QUALIFY row_number() OVER (PARTITION BY j->>'id' ORDER BY seq DESC, row_index DESC) = 1
)"""

ORDER_STATUS_DAILY = "WITH cur AS (" + CDC_CURRENT_ORDERS + """)
SELECT CASE WHEN strpos(create_time, ' ') > 0 THEN split_part(create_time, ' ', 1) END AS create_date, order_status,
       count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS gmv
FROM cur GROUP BY ALL"""

# Documents ------------------------------------------------------------------------------------------------

DOCS = """WITH docs AS (
  SELECT index_name, doc_id, id, name, write_seq FROM doc_writes WHERE doc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_seq DESC) = 1
),
hits AS (SELECT doc_id, id, name FROM docs WHERE index_name = 'shelf_books' AND name = 'Quiet Harbour')
"""
DOC_UPSERT = DOCS + "SELECT * FROM docs"
DOC_TERM_FILTER = DOCS + "SELECT * FROM hits"
DOC_HIT_COUNT = DOCS + "SELECT count(*) AS total FROM hits"
DOC_TOP_HITS = DOCS + "SELECT * FROM hits ORDER BY doc_id LIMIT 10"
DOC_FIELDS = DOCS + """,
top AS (SELECT * FROM hits ORDER BY doc_id LIMIT 10)
SELECT doc_id, 'id' AS field, id AS value FROM top UNION ALL SELECT doc_id, 'name', name FROM top"""

# Sales ----------------------------------------------------------------------------------------------------

SALES = ORDERS.rstrip() + """,
detail AS (
  SELECT CAST(l.id AS VARCHAR) AS order_detail_id, o.id AS order_id, o.user_id, CAST(l.sku_id AS VARCHAR) AS sku_id,
         u.gender AS user_gender,
         CAST(CASE WHEN u.birthday IS NULL OR try_cast(o.create_date AS DATE) IS NULL THEN NULL
              ELSE date_part('year', try_cast(o.create_date AS DATE)) - date_part('year', u.birthday)
                   - CASE WHEN (date_part('month', try_cast(o.create_date AS DATE)), date_part('day', try_cast(o.create_date AS DATE)))
                               < (date_part('month', u.birthday), date_part('day', u.birthday)) THEN 1 ELSE 0 END
              END AS INTEGER) AS user_age,
         try_cast(u.user_level AS INTEGER) AS user_level, CAST(l.order_price AS DECIMAL(18,2)) AS sku_price,
         s.sku_name, CAST(s.tm_id AS VARCHAR) AS sku_tm_id, l.sku_num, o.province_id, o.create_date AS dt
  FROM order_lines l
  JOIN orders o ON CAST(l.order_id AS VARCHAR) = o.id
  JOIN shop_users u ON o.user_id = CAST(u.id AS VARCHAR)
  JOIN sku_catalog s ON l.sku_id = s.id
),
matches AS (
  SELECT * FROM detail WHERE dt = (SELECT max(dt) FROM detail) AND strpos(lower(sku_name), 'red') > 0
)
"""
SALE_DETAIL = SALES + "SELECT * FROM detail"
SKU_SALES_DAILY = SALES + """
SELECT dt, sku_id, max(sku_name) AS sku_name, count(*) AS lines, CAST(sum(sku_num) AS BIGINT) AS units,
       CAST(sum(CAST(sku_price * sku_num AS DECIMAL(38,2))) AS DOUBLE) AS revenue
FROM detail GROUP BY ALL"""
SALE_SEARCH = SALES + "SELECT * FROM matches"
SALE_PAGE = SALES + """
SELECT *, (SELECT count(*) FROM matches) AS total FROM matches ORDER BY order_detail_id LIMIT 10 OFFSET 0"""
SALE_AGE_SHARE = SALES + """
SELECT age_group, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM matches) AS pct
FROM (SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
                  WHEN user_age < 30 THEN '20_29' ELSE '30_plus' END AS age_group FROM matches)
GROUP BY ALL"""
SALE_GENDER_SHARE = SALES + """
SELECT user_gender, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM matches) AS pct
FROM matches GROUP BY ALL"""
PROVINCE_SALES = SALES + """
SELECT d.province_id, p.name AS province_name, CAST(sum(d.sku_num) AS BIGINT) AS units,
       CAST(least(floor(sum(d.sku_num) / 100), 5) AS INTEGER) AS band
FROM detail d LEFT JOIN provinces p ON CAST(p.id AS VARCHAR) = d.province_id
GROUP BY ALL"""
ORPHAN_ORDER_LINES = ORDERS + """
SELECT l.id, l.order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN u.id IS NULL THEN 'no_user' ELSE 'no_product' END AS reason
FROM order_lines l
LEFT JOIN orders o ON CAST(l.order_id AS VARCHAR) = o.id
LEFT JOIN shop_users u ON o.user_id = CAST(u.id AS VARCHAR)
LEFT JOIN sku_catalog s ON l.sku_id = s.id
WHERE o.id IS NULL OR u.id IS NULL OR s.id IS NULL"""

SALE_DETAIL_AT_ORDER_TIME = SALES.rstrip() + _ENTRIES.replace("WITH", ",", 1).rstrip() + _ROWS + """,
images AS (
  SELECT seq, row_index, event_type, epoch_ms(executed_at) AS changed, r.before AS b, r.after AS a FROM row_changes
  WHERE entry_type = 'ROWDATA' AND database = 'shop' AND table_name = 'user_info'
),
timed AS (SELECT id, user_id, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) AS t FROM orders),
buyers AS (
  SELECT o.id, coalesce(
    (SELECT max_by({'gender': """ + _image_value("a", "gender") + ", 'level': " + _image_value("a", "user_level") + """}, (seq, row_index))
     FROM images WHERE """ + _image_value("a", "id") + """ = o.user_id AND event_type IN ('INSERT', 'UPDATE') AND changed <= o.t),
    (SELECT min_by({'gender': """ + _image_value("b", "gender") + ", 'level': " + _image_value("b", "user_level") + """}, (seq, row_index))
     FROM images WHERE """ + _image_value("b", "id") + """ = o.user_id AND event_type IN ('UPDATE', 'DELETE') AND changed > o.t)) AS held
  FROM timed o
)
SELECT d.* REPLACE (
  CASE WHEN held IS NULL THEN user_gender ELSE held.gender END AS user_gender,
  CASE WHEN held IS NULL THEN user_level ELSE try_cast(held.level AS INTEGER) END AS user_level)
FROM detail d JOIN buyers b ON b.id = d.order_id"""
ORDER_ATTRIBUTION = LAUNCHES_AND_ORDERS + """
SELECT o.id, o.user_id, o.create_date, o.total_amount, l.ts AS launch_ts, l.mid, l.os, l.ch, l.vs
FROM orders o LEFT JOIN launches l
  ON l.uid = o.user_id AND l.ts <= epoch_ms(try_strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC NULLS LAST, l.msg_offset DESC, l.msg_partition DESC) = 1"""

SALES_CUBE = SALES + """
SELECT concat_ws(',', """ + ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in (
    "dt", "province_id", "sku_tm_id", "user_gender", "age_group")) + """) AS grouped_by,
  dt, province_id, sku_tm_id, user_gender, age_group, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
  CAST(sum(sku_num) AS BIGINT) AS units, CAST(sum(CAST(sku_price * sku_num AS DECIMAL(38,2))) AS DOUBLE) AS revenue
FROM (SELECT *, CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under_20'
                     WHEN user_age < 30 THEN '20_29' ELSE '30_plus' END AS age_group FROM detail)
GROUP BY CUBE (dt, province_id, sku_tm_id, user_gender, age_group)"""
BOUGHT_TOGETHER = SALES.rstrip() + """, n AS (SELECT sku_id, count(DISTINCT order_id) AS orders FROM detail GROUP BY sku_id)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(DISTINCT a.order_id) AS orders, any_value(na.orders) AS orders_a,
  any_value(nb.orders) AS orders_b, count(DISTINCT a.order_id) * any_value((SELECT count(DISTINCT order_id) FROM detail))
    / CAST(any_value(na.orders) * any_value(nb.orders) AS DOUBLE) AS lift
FROM detail a JOIN detail b ON a.order_id = b.order_id AND CAST(a.sku_id AS BIGINT) < CAST(b.sku_id AS BIGINT)
JOIN n na ON na.sku_id = a.sku_id JOIN n nb ON nb.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id"""
TRENDING_PRODUCTS = ACTIONS + """
SELECT win_end, CAST(row_number() OVER (PARTITION BY win_end ORDER BY clicks DESC, itemid) AS INTEGER) AS rank, itemid, clicks, devices
FROM (
  SELECT e.win_end, itemid, count(*) AS clicks, count(DISTINCT mid) AS devices
  FROM (SELECT *, unnest(generate_series(ts // 300000 * 300000 + 300000, ts // 300000 * 300000 + 3600000, 300000)) AS win_end
        FROM actions WHERE evid = 'clickItem' AND itemid IS NOT NULL) e
  GROUP BY ALL
) QUALIFY rank <= 10"""
ACTIVE_DEVICES_ROLLING = LAUNCHES + """
SELECT d.log_date, n.days, count(DISTINCT a.mid) AS active, count(DISTINCT a.mid) FILTER (WHERE a.log_date = d.log_date) AS dau,
       count(DISTINCT a.mid) FILTER (WHERE a.log_date = d.log_date) / CAST(count(DISTINCT a.mid) AS DOUBLE) AS stickiness
FROM (SELECT DISTINCT log_date FROM dau) d CROSS JOIN (VALUES (7), (30)) n(days)
JOIN dau a ON CAST(a.log_date AS DATE) BETWEEN CAST(d.log_date AS DATE) - n.days + 1 AND CAST(d.log_date AS DATE)
GROUP BY d.log_date, n.days"""
REVENUE_RESTATEMENTS = "WITH" + _PARSED.format(name="order", table="order_msgs") + "," + _ORDER_CLASSIFIED + """,
valid AS (
  SELECT j->>'id' AS id, msg_offset, msg_partition, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrived,
         split_part(j->>'create_time', ' ', 1) AS create_date, coalesce(try_cast(j->>'total_amount' AS DECIMAL(18,2)), 0) AS total_amount
  FROM order_c WHERE reason IS NULL
),
known AS (
  SELECT d.day, v.* FROM (SELECT DISTINCT unnest([arrived, arrived + 1]) AS day FROM valid) d JOIN valid v ON v.arrived <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, v.id ORDER BY v.msg_offset DESC, v.msg_partition DESC) = 1
),
daily AS (SELECT day, create_date, count(*) AS n, sum(total_amount) AS amount FROM known GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT arrived AS day FROM valid) CROSS JOIN (SELECT DISTINCT create_date FROM daily)),
latest_before AS (
  SELECT g.*, (SELECT max(day) FROM daily WHERE day < g.day) AS before FROM grid g
),
changes AS (
  SELECT g.create_date, strftime(g.day, '%Y-%m-%d') AS arrival_date, coalesce(a.n, 0) - coalesce(b.n, 0) AS order_change,
         CAST(coalesce(a.amount, 0) - coalesce(b.amount, 0) AS DECIMAL(28,2)) AS amount_change,
         CAST(coalesce(a.amount, 0) AS DECIMAL(28,2)) AS amount
  FROM latest_before g LEFT JOIN daily a ON a.day = g.day AND a.create_date = g.create_date
  LEFT JOIN daily b ON b.day = g.before AND b.create_date = g.create_date
)
SELECT * FROM changes WHERE order_change <> 0 OR amount_change <> 0"""
PAYMENT_RECONCILIATION = ORDERS.rstrip() + ", mirror AS (" + SHOP_MIRROR + """),
payments AS (
  SELECT row_json->>'order_id' AS order_id, try_cast(row_json->>'total_amount' AS DECIMAL(18,2)) AS amount
  FROM mirror WHERE table_name = 'payment_info'
),
paid AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid, bool_or(amount IS NULL) AS unread FROM payments GROUP BY ALL)
SELECT coalesce(p.order_id, o.id) AS order_id, coalesce(payments, 0) AS payments, o.total_amount AS order_amount,
  CAST(coalesce(paid, 0) AS DECIMAL(28,2)) AS paid,
  CASE WHEN o.id IS NULL THEN 'no_order' WHEN payments IS NULL THEN 'unpaid' WHEN o.total_amount IS NULL OR unread THEN 'unclear'
       WHEN coalesce(paid, 0) < o.total_amount THEN 'short' WHEN paid = o.total_amount THEN 'settled' ELSE 'excess' END AS state
FROM paid p FULL JOIN orders o ON o.id = p.order_id"""

PRODUCT_CONVERSION = SALES.rstrip() + ACTIONS.replace("WITH", ",", 1) + """,
views AS (SELECT itemid, uid, ts FROM actions WHERE evid = 'clickItem' AND uid IS NOT NULL)
SELECT CAST(s.id AS VARCHAR) AS sku_id,
       (SELECT count(DISTINCT uid) FROM views WHERE itemid = CAST(s.id AS VARCHAR)) AS viewers,
       (SELECT count(DISTINCT uid) FROM actions WHERE evid = 'addCart' AND itemid = CAST(s.id AS VARCHAR)) AS cart_users,
       (SELECT count(DISTINCT user_id) FROM detail d WHERE d.sku_id = CAST(s.id AS VARCHAR)) AS buyers,
       (SELECT count(DISTINCT d.user_id) FROM detail d JOIN orders o ON o.id = d.order_id
        JOIN views v ON v.itemid = d.sku_id AND v.uid = d.user_id
        WHERE d.sku_id = CAST(s.id AS VARCHAR)
          AND v.ts < epoch_ms(try_strptime(o.create_time, '%Y-%m-%d %H:%M:%S'))) AS buyers_after_view
FROM sku_catalog s"""

# Feeds ----------------------------------------------------------------------------------------------------


def _health(kind: str, table: str, classified: str, event_date: str) -> str:
    return f"""
SELECT '{kind}' AS topic, arrival_date, CAST(sum(copies) AS BIGINT) AS records, count(*) AS distinct_records,
       CAST(sum(copies) AS BIGINT) - count(*) AS redelivered,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND event_date < arrival_date) AS late
FROM (
  SELECT strftime(m.arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS arrival_date, m.msg_partition, m.msg_offset,
         count(*) AS copies, any_value(c.reason) AS reason, any_value({event_date}) AS event_date
  FROM {table} m JOIN {classified} c USING (msg_partition, msg_offset)
  GROUP BY ALL
) GROUP BY arrival_date"""


TOPIC_HEALTH = ("WITH" + _PARSED.format(name="launch", table="launch_msgs") + ","
                + _EVENT_CLASSIFIED.format(name="launch", **_LAUNCH_RULES) + ","
                + _PARSED.format(name="action", table="action_msgs") + ","
                + _EVENT_CLASSIFIED.format(name="action", **_ACTION_RULES) + ","
                + _PARSED.format(name="order", table="order_msgs") + "," + _ORDER_CLASSIFIED
                + _health("launch", "launch_msgs", "launch_c",
                          "strftime(epoch_ms(try_cast(c.j->>'ts' AS BIGINT)), '%Y-%m-%d')")
                + "\nUNION ALL" + _health("action", "action_msgs", "action_c",
                                          "strftime(epoch_ms(try_cast(c.j->>'ts' AS BIGINT)), '%Y-%m-%d')")
                + "\nUNION ALL" + _health("order", "order_msgs", "order_c", "split_part(c.j->>'create_time', ' ', 1)"))

# Streams: their stored result after the whole topic equals the batch form --------------------------------

NEW_DEVICES_STREAM = LAUNCHES + "SELECT mid, min(log_date) AS first_date, count(*) AS launches FROM launches GROUP BY mid"

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "ingest_startup_log": INGEST_STARTUP_LOG,
    "ingest_event_log": INGEST_EVENT_LOG,
    "ingest_orders": INGEST_ORDERS,
    "ingest_rejects": INGEST_REJECTS,
    "first_launch": FIRST_LAUNCH,
    "unseen_devices": UNSEEN_DEVICES,
    "unseen_devices_one_day": UNSEEN_DEVICES_ONE_DAY,
    "dau_total": DAU_TOTAL,
    "dau_hourly": DAU_HOURLY,
    "new_devices": NEW_DEVICES,
    "daily_activity": DAILY_ACTIVITY,
    "dau_cumulative": DAU_CUMULATIVE,
    "hourly_active": HOURLY_ACTIVE,
    "dau_by_channel": DAU_BY_CHANNEL,
    "late_arrivals": LATE_ARRIVALS,
    "gmv_total": GMV_TOTAL,
    "gmv_hourly": GMV_HOURLY,
    "province_gmv_daily": PROVINCE_GMV_DAILY,
    "realtime_total": REALTIME_TOTAL,
    "realtime_hours": REALTIME_HOURS,
    "realtime_hours_revenue": REALTIME_HOURS_REVENUE,
    "hourly_comparison_all_days": HOURLY_COMPARISON_ALL_DAYS,
    "day_over_day": DAY_OVER_DAY,
    "daily_kpis": DAILY_KPIS,
    "device_evidence": DEVICE_EVIDENCE,
    "alerting_windows": ALERTING_WINDOWS,
    "coupon_alerts": COUPON_ALERTS,
    "coupon_alerts_minute_slide": COUPON_ALERTS_MINUTE_SLIDE,
    "alert_daily_summary": ALERT_DAILY_SUMMARY,
    "device_account_fanout": DEVICE_ACCOUNT_FANOUT,
    "alerted_account_orders": ALERTED_ACCOUNT_ORDERS,
    "abused_coupon_items": ABUSED_COUPON_ITEMS,
    "device_alert_lookup": DEVICE_ALERT_LOOKUP,
    "cdc_row_images": CDC_ROW_IMAGES,
    "cdc_feed_summary": CDC_FEED_SUMMARY,
    "cdc_current_orders": CDC_CURRENT_ORDERS,
    "order_history": ORDER_HISTORY,
    "shop_mirror": SHOP_MIRROR,
    "cdc_order_load": CDC_ORDER_LOAD,
    "cdc_messages": CDC_MESSAGES,
    "order_status_daily": ORDER_STATUS_DAILY,
    "doc_upsert": DOC_UPSERT,
    "doc_term_filter": DOC_TERM_FILTER,
    "doc_hit_count": DOC_HIT_COUNT,
    "doc_top_hits": DOC_TOP_HITS,
    "doc_fields": DOC_FIELDS,
    "trending_products_stream": TRENDING_PRODUCTS,
    "active_devices_rolling": ACTIVE_DEVICES_ROLLING,
    "revenue_restatements": REVENUE_RESTATEMENTS,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "sale_detail_stream": SALE_DETAIL,
    "topic_health": TOPIC_HEALTH,
    "dau_stream": FIRST_LAUNCH,
    "dau_hourly_stream": DAU_HOURLY,
    "order_stream": ORDER_STREAM,
    "gmv_hourly_stream": GMV_HOURLY,
    "alert_stream": COUPON_ALERTS,
    "cdc_stream": CDC_MESSAGES,
    "new_devices_stream": NEW_DEVICES_STREAM,
}
