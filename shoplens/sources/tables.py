"""Read the shop's stored tables and topic snapshots.

A data folder holds one Parquet file (or folder) per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas

TOPICS = {"launch": "launch_msgs", "action": "action_msgs", "order": "order_msgs"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


def topic(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read a snapshot of one topic (``launch``, ``action`` or ``order``) as a table."""
    return spark.read.schema(schemas.TOPIC_SCHEMA).parquet(table_path(data_dir, TOPICS[kind]))


def binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded change entries of the shop database."""
    return spark.read.schema(schemas.BINLOG_SCHEMA).parquet(table_path(data_dir, "binlog_entries"))
