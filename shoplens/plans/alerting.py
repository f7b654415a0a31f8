"""Action-side queries: ingestion, sliding-window evidence, coupon-abuse alerts and their uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import alerts, ingest, rings
from shoplens.plans import common
from shoplens.schemas import ALERT_COLUMNS
from shoplens.session import run_folder


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid action records, one per distinct record, keyed by device."""
    return common.actions(spark, data_dir).select(*ingest.ACTION_COLUMNS)


def device_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence of every 5-minute window (3-second slide) that holds an action of a device."""
    return alerts.device_evidence(common.actions(spark, data_dir, dedup=False))


def alerting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5-minute window (3-second slide) that meets the coupon-abuse rule."""
    return alerts.alerting_windows(common.actions(spark, data_dir, dedup=False))


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts over all actions, one per device-minute: the batch form of the alert job."""
    return alerts.coupon_alerts(common.actions(spark, data_dir, dedup=False)).select(*ALERT_COLUMNS)


def coupon_alerts_minute_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with windows sliding once a minute: cheaper, finds fewer."""
    return alerts.coupon_alerts(common.actions(spark, data_dir, dedup=False), slide_ms=60_000).select(*ALERT_COLUMNS)


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, devices and accounts flagged per day."""
    return alerts.daily_summary(coupon_alerts(spark, data_dir))


def device_account_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day, accounts using it and accounts claiming coupons on it."""
    return alerts.device_account_fanout(common.actions(spark, data_dir))


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed on the alert day by accounts named in alerts."""
    return alerts.account_orders(coupon_alerts(spark, data_dir), common.orders(spark, data_dir))


def abused_coupon_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items ranked by the alerts listing them."""
    return alerts.abused_items(coupon_alerts(spark, data_dir))


def device_alert_lookup(spark: SparkSession, data_dir: str, mid: str | None = None, date_from: str | None = None,
                        date_to: str | None = None) -> DataFrame:
    """Alerts of one device between two dates, newest first.

    Without a device, the device with the most alerts (ties: smallest id) is looked
    up; without dates, the whole history.
    """
    found = coupon_alerts(spark, data_dir)
    if mid is None:
        busiest = (found.groupBy("mid").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), F.col("mid")).limit(1).select("mid").scalar())
        device = busiest
    else:
        device = F.lit(mid)
    return alerts.device_lookup(found, device, date_from or "0000-01-01", date_to or "9999-12-31")


def account_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped into rings that claim coupons on shared devices."""
    edges = rings.claim_edges(common.actions(spark, data_dir, dedup=False))
    work = run_folder(spark, "account_rings")
    labels = rings.components(edges, work)
    stored_edges = spark.read.parquet(f"{work}/edges")
    return rings.rings(stored_edges, labels)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents with the date partition first, as the alert collection stores them."""
    return coupon_alerts(spark, data_dir).orderBy(F.col("alert_date"), F.col("doc_id"))
