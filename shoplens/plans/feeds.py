"""Raw-feed queries: rejected records and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import feeds
from shoplens.sources import tables


def _topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {kind: tables.topic(spark, data_dir, kind) for kind in ("launch", "action", "order")}


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of all three topics that cannot be used, with the reason."""
    return feeds.all_rejects(_topics(spark, data_dir))


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and arrival day: records, redeliveries, rejects and late records."""
    return feeds.topic_health(_topics(spark, data_dir))
