"""Helpers that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.session import run_folder

#: Rows that one sorted run of a numbered table is meant to hold.
RUN_ROWS = 100_000
#: Upper case to lower case; every ASCII character but letters and digits to a space.
CLEAN = bytes(ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else 32 if i < 128 else i for i in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(CLEAN).split()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared state folder and read back, so later steps don't repeat its work."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def running_sum(df: DataFrame, group: str, rows: Column, value: Column, ties: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that precede each row within its ``group``.

    Rows stand in the order of the bigint column ``key`` (evenly spread hashes), then of
    ``ties``. ``rows`` is the group's row count. A group is cut into key ranges of about
    ``RUN_ROWS`` rows; each range is summed and sorted by itself and starts from the sum of the
    ranges before it, so a group of any size is spread over many tasks. A null ``group``
    is a group like any other.
    """
    # 31 bits of the key, scaled to the number of ranges: keeps the order of the keys.
    runs = F.ceil(rows / F.lit(RUN_ROWS)).cast("bigint")
    df = df.withColumn("_run", F.shiftright(F.shiftrightunsigned(F.col("key"), 33) * runs, 31))
    sums = df.groupBy(group, "_run").agg(F.sum(value).alias("_sum"))
    ahead = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col("_run").alias("_at"),
                         F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    within = (Window.partitionBy(group, "_run").orderBy(F.shiftrightunsigned(F.col("key"), 33), "key", *ties)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_run") == F.col("_at")))
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_run", "_group", "_at", "_start"))
