"""Keyed tables that are only ever appended to.

A write adds new versions of rows, or a version marked ``removed``; a read keeps the newest version
of each key. So a write costs no more than its own rows, however large the table is, and writing the
same versions again changes nothing. Removal markers stay, so an old version that is written late
doesn't bring a removed row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.revenue import latest_per_key
from shoplens.sources import storage


def append(versions: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Add versions; ``partition_col`` must hold the same value in every version of a key."""
    writer = versions.write.mode("append")
    (writer.partitionBy(partition_col) if partition_col else writer).parquet(path)


def current(spark: SparkSession, path: str, schema: T.StructType | str, keys: list[str],
            version: list[str]) -> DataFrame:
    """The newest version of each key, without removed ones.

    Only the columns of ``schema`` are read. A table not written yet has no rows.
    """
    stored = _read(spark, path, schema)
    return latest_per_key(stored, keys, version, stored.columns).where(~F.col("removed"))


def compact(spark: SparkSession, path: str, into: str, schema: T.StructType | str, keys: list[str],
            version: list[str], partition_col: str | None = None) -> None:
    """Write the newest version of each key, removal markers included, to the new folder ``into``.

    The table at ``path`` stays as it is, for readers that still use it.
    """
    stored = _read(spark, path, schema)
    append(latest_per_key(stored, keys, version, stored.columns), into, partition_col)


def _read(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return storage.read_table(spark, path, schema)
