"""Keyed, date-partitioned Parquet tables: append-if-new and upsert.

Plain Parquet has no MERGE, so an upsert reads the partitions it touches, keeps the
newest row per key and overwrites exactly those partitions (dynamic partition
overwrite). Both writers are idempotent: writing the same batch twice leaves the
table unchanged, which is what makes stream replays and restarts safe. They assume
one writer per table, as a streaming query guarantees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.revenue import latest_per_key


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a written table (its commit marker or any part files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a partitioned table with its declared schema (partition values stay text)."""
    return spark.read.schema(schema).parquet(path)


def scan_date(spark: SparkSession, path: str, schema: T.StructType | str, date_col: str, date: str) -> DataFrame:
    """Rows of a date-partitioned table for one date; only that partition is listed and read."""
    return read_table(spark, path, schema).where(F.col(date_col) == F.lit(date))


def scan_date_jdbc(spark: SparkSession, url: str, table: str, date_col: str, date: str,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """The same read from a database table over JDBC; the date predicate is pushed to the database."""
    return spark.read.jdbc(url, table, properties=properties or {}).where(F.col(date_col) == F.lit(date))


def _partition_values(df: DataFrame, col: str) -> list:
    # Distinct partition values of one batch: bounded by the days (or buckets) it spans.
    return [r[0] for r in df.select(col).distinct().collect()]


def _write(df: DataFrame, path: str, partition_col: str, mode: str) -> None:
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def append_new(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], partition_col: str,
               values: list | None = None) -> None:
    """Append the rows of ``batch`` whose key is not stored yet.

    ``keys`` must include ``partition_col`` so that the lookup reads only the
    partitions the batch touches (``values``, when the caller knows them). Keys
    already stored are found first, and the batch is then anti-joined with that small result.
    A batch of usual size is broadcast for this, so stored rows aren't shuffled.
    """
    if exists(spark, path):
        if values is None:
            values = _partition_values(batch, partition_col)
        stored = read_table(spark, path, batch.schema).where(F.col(partition_col).isin(values)).select(*keys)
        known = stored.join(batch.select(*keys), keys, "left_semi")
        batch = batch.join(known, keys, "left_anti")
    _write(batch, path, partition_col, "append")


def upsert(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], version: list[str],
           partition_col: str, stable_partition: bool = False,
           before_write: Callable[[list], None] | None = None) -> list:
    """Merge ``batch`` into the table at ``path``: per key the greatest ``version`` wins.

    Touched partitions are those of the batch and, unless ``stable_partition`` says a
    key never changes partition, those currently holding its keys (found by a
    key-only scan), so a key that moves partition leaves no stale copy behind. A partition
    that loses its last row is emptied. ``before_write`` gets the touched values before anything is written.
    Returns the touched values.

    Parquet stores an empty partition value as null; both count as the empty text here.
    """
    columns = batch.columns
    # The batch is read several times below (partitions, merge); compute it once.
    batch = latest_per_key(batch, keys, version, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not exists(spark, path):
            touched = _partition_values(batch, partition_col)
            if before_write:
                before_write(touched)
            _write(batch, path, partition_col, "overwrite")
            return touched
        stored = read_table(spark, path, batch.schema)
        if dict(batch.dtypes)[partition_col] == "string":
            stored = stored.fillna("", [partition_col])
        if stable_partition:
            touched = _partition_values(batch, partition_col)
        else:
            holding = stored.select(*keys, partition_col).join(batch.select(*keys), keys, "left_semi")
            holding = holding.select(partition_col)
            touched = _partition_values(batch.select(partition_col).unionByName(holding), partition_col)
        if before_write:
            before_write(touched)
        old = stored.where(F.col(partition_col).isin(touched))
        merged = latest_per_key(old.unionByName(batch), keys, version, columns)
        # Only a partition that the batch itself has no rows for can lose its last row.
        left = set(touched) - set(_partition_values(batch, partition_col))
        emptied = left - set(_partition_values(merged.where(F.col(partition_col).isin(left)), partition_col)) if left else set()
        _write(merged, path, partition_col, "overwrite")
        empty_partitions(batch, path, partition_col, emptied)
        return touched
    finally:
        batch.unpersist()


def compact(spark: SparkSession, path: str, schema: T.StructType | str, partition_col: str,
            values: list | None = None, rows_per_file: int = 5_000_000) -> None:
    """Rewrite partitions of a table into few files, leaving its rows unchanged.

    Appending micro-batches leaves many small files per date; compacting closed
    dates keeps scans fast. ``values`` limits the work to some partitions (default:
    all). Each partition is written by one task in files of at most ``rows_per_file``
    rows; the swap happens at commit, like an upsert.
    """
    df = read_table(spark, path, schema)
    if values is not None:
        df = df.where(F.col(partition_col).isin(values))
    (df.repartition(partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", rows_per_file).partitionBy(partition_col).parquet(path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (job progress) straight through the file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_markers(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name -> text of the small files in ``folder`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return {}
    out = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        stream = fs.open(status.getPath())
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            out[name] = reader.readLine() or ""
        finally:
            stream.close()
    return out


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, values: list | None = None) -> None:
    """Replace the partitions present in ``df``, and empty those of ``values`` that are not."""
    _write(df, path, partition_col, "overwrite")
    if values:
        empty_partitions(df, path, partition_col, set(values) - {v or "" for v in _partition_values(df, partition_col)})


def empty_partitions(like: DataFrame, path: str, partition_col: str, values: set) -> None:
    """Overwrite partitions of a table with no rows."""
    name = like.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    for value in values:
        like.drop(partition_col).where("false").write.mode("overwrite").parquet(f"{path}/{name(partition_col, value)}")
