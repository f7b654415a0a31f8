"""The continuous jobs run over a topic snapshot until it is consumed.

Each function streams the stored topic (or change log) through the job with an
``availableNow`` trigger, into fresh tables and a fresh checkpoint under the shared
state folder, and returns the stored result. Pointing the same job at a Kafka topic
or a growing folder with the default 3-second trigger runs it continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.operators import reports
from shoplens.schemas import DAU_COLUMNS, ORDER_COLUMNS
from shoplens.session import run_folder
from shoplens.sources import storage, tables
from shoplens.sources.topics import change_stream, message_stream, stream_path, topic_stream
from shoplens.streaming import jobs, late_alerts, order_feed, pane_alerts, sale_detail, trending

_DAU_SCHEMA = ("log_date string, mid string, log_hour string, uid string, appid string, area string, os string, "
               "ch string, type string, vs string, ts bigint")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _launch_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_stream(spark, tables.table_path(data_dir, "launch_msgs"))


def run_dau(spark: SparkSession, data_dir: str, hourly: bool = False) -> jobs.DauPaths:
    base = run_folder(spark, "dau_stream")
    paths = jobs.DauPaths(table=f"{base}/dau", checkpoint=f"{base}/checkpoint", rejects=f"{base}/rejects",
                          hourly=f"{base}/dau_hourly" if hourly else None)
    _run(jobs.start_dau(_launch_source(spark, data_dir), paths, available_now=True))
    return paths


def dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU table after streaming the whole launch topic."""
    paths = run_dau(spark, data_dir)
    return _stored(spark, paths.table, _DAU_SCHEMA).select(*DAU_COLUMNS)


def dau_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly device counts kept in step with the DAU table."""
    paths = run_dau(spark, data_dir, hourly=True)
    return _stored(spark, paths.hourly, "log_hour string, devices bigint, log_date string").select(
        "log_date", "log_hour", "devices")


_ORDER_SCHEMA = ", ".join(
    [f"{c} string" if c != "total_amount" else "total_amount decimal(18,2)" for c in ORDER_COLUMNS]
    + ["msg_offset bigint", "msg_partition int"])


def run_orders(spark: SparkSession, data_dir: str, hourly: bool = False) -> jobs.OrderPaths:
    base = run_folder(spark, "order_stream")
    paths = jobs.OrderPaths(table=f"{base}/orders", checkpoint=f"{base}/checkpoint", rejects=f"{base}/rejects",
                            hourly=f"{base}/gmv_hourly" if hourly else None)
    source = topic_stream(spark, tables.table_path(data_dir, "order_msgs"))
    _run(jobs.start_orders(source, paths, available_now=True))
    return paths


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table after streaming the whole order topic."""
    paths = run_orders(spark, data_dir)
    return _stored(spark, paths.table, _ORDER_SCHEMA).fillna("", ["create_date"]).select(*ORDER_COLUMNS)


def gmv_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue kept current by the order job."""
    paths = run_orders(spark, data_dir, hourly=True)
    return _stored(spark, paths.hourly, "create_hour string, sum_amount double, create_date string").select(
        "create_date", "create_hour", "sum_amount")


def _run_to_end(spark: SparkSession, data_dir: str, base: str, start: Callable[[DataFrame], list[StreamingQuery]]) -> None:
    """Stream the action topic through a job and close all windows.

    Without a limit of files, the first micro-batch holds all actions and the closing record, so none is late.
    """
    pane_alerts.closing_record(spark).write.parquet(f"{base}/end")
    source = topic_stream(spark, tables.table_path(data_dir, "action_msgs")).unionByName(topic_stream(spark, f"{base}/end"))
    for job in start(source):
        _run(job)


def alert_stream(spark: SparkSession, data_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """The alert collection after streaming the whole action topic and closing all windows."""
    base = run_folder(spark, "alert_stream")
    paths = pane_alerts.PanePaths(alerts=f"{base}/alerts", checkpoint=f"{base}/checkpoint", rejects=f"{base}/rejects")
    _run_to_end(spark, data_dir, base, lambda source: pane_alerts.start_pane_alerts(source, paths, delay_ms, available_now=True))
    return pane_alerts.read_alerts(spark, paths)


def trending_products_stream(spark: SparkSession, data_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """The products viewed most in each hour, every five minutes, after streaming the whole action topic."""
    base = run_folder(spark, "trending")
    paths = trending.TrendPaths(panes=f"{base}/panes", checkpoint=f"{base}/checkpoint", rejects=f"{base}/rejects")
    _run_to_end(spark, data_dir, base, lambda source: trending.start_trending(source, paths, delay_ms, available_now=True))
    return trending.trending(trending.read_panes(spark, paths))


def alert_stream_late_events(spark: SparkSession, data_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """The alerts after streaming the whole action topic, late actions included, and which may still change."""
    base = run_folder(spark, "late_alerts")
    paths = jobs.AlertPaths(alerts=f"{base}/alerts", events=f"{base}/events", progress=f"{base}/progress",
                            checkpoint=f"{base}/checkpoint", rejects=f"{base}/rejects")
    _run(late_alerts.start_late_alerts(topic_stream(spark, tables.table_path(data_dir, "action_msgs")), paths,
                                       available_now=True))
    return late_alerts.read_late_alerts(spark, paths, delay_ms)


def run_sale_detail(spark: SparkSession, data_dir: str) -> sale_detail.SalePaths:
    base = run_folder(spark, "sale_detail_stream")
    paths = sale_detail.SalePaths(detail=f"{base}/detail", lines=f"{base}/lines", rejects=f"{base}/rejects",
                                  checkpoint=f"{base}/checkpoint")
    lines = spark.readStream.schema(sale_detail.LINE_SCHEMA).parquet(stream_path(spark, tables.table_path(data_dir, "order_lines")))
    orders = topic_stream(spark, tables.table_path(data_dir, "order_msgs"))
    for job in sale_detail.start_sale_detail(lines, orders, tables.load(spark, data_dir, "shop_users"),
                                             tables.load(spark, data_dir, "sku_catalog"), paths, available_now=True):
        _run(job)
    return paths


def sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sale detail after streaming all order lines and order messages."""
    return sale_detail.read_sale_detail(spark, run_sale_detail(spark, data_dir))


def cdc_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages routed from the change log, as written to the order topic folder."""
    base = run_folder(spark, "cdc_stream")
    entries = change_stream(spark, tables.table_path(data_dir, "binlog_entries"))
    _run(jobs.start_cdc(entries, f"{base}/order_topic", f"{base}/checkpoint", available_now=True))
    return _stored(spark, f"{base}/order_topic", "seq bigint, row_index int, value string")


def order_feed_revenue(spark: SparkSession, changes: DataFrame) -> DataFrame:
    """Run the order feed over a stream of change messages until it is consumed; revenue per creation hour."""
    base = run_folder(spark, "order_feed")
    paths = order_feed.FeedPaths(topic=f"{base}/order_topic", orders=f"{base}/orders",
                                 checkpoint=f"{base}/checkpoint", rejects=f"{base}/rejects")
    for query in order_feed.start_publishing(changes, paths, available_now=True):
        _run(query)
    _run(order_feed.start_loading(message_stream(spark, paths.topic), paths, available_now=True))
    return order_feed.hourly_revenue(spark, paths)


def new_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's first-seen date and launch count, kept by a stateful stream."""
    base = run_folder(spark, "first_seen")
    _run(jobs.start_first_seen(_launch_source(spark, data_dir), f"{base}/devices", f"{base}/checkpoint",
                               available_now=True))
    return jobs.read_first_seen(spark, f"{base}/devices")


def _stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table a job wrote, or an empty one of the same schema when it wrote nothing."""
    schema = StructType.fromDDL(ddl)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return storage.read_table(spark, path, schema).select(*schema.names)


def stored_figures(spark: SparkSession, devices: str, orders: str, date: str | None = None) -> DataFrame:
    """Devices and revenue of one date, per hour and in total, from the tables that the jobs keep.

    Only the partitions of that date are read. Without a date, the latest of the device table is taken.
    """
    if date is None:
        date = _stored(spark, devices, _DAU_SCHEMA).agg({"log_date": "max"}).first()[0] or ""
    return reports.date_figures(storage.scan_date(spark, devices, _DAU_SCHEMA, "log_date", date),
                                storage.scan_date(spark, orders, _ORDER_SCHEMA, "create_date", date), date)


def dashboard_from_tables(spark: SparkSession, data_dir: str, date: str | None = None) -> DataFrame:
    """Bring the device and order tables up to date from the topics, then answer for one date from them."""
    return stored_figures(spark, run_dau(spark, data_dir).table, run_orders(spark, data_dir).table, date)
