"""Which records of a log a job has taken, kept as intervals of positions.

A record that is delivered again has the position it had before. Positions follow each other almost without gaps,
so those already taken form a few intervals: what a job remembers grows with the gaps in the log, not with its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.sources import storage

#: Positions of one block, as a power of two. Blocks are merged, and looked up, by themselves.
BLOCK_BITS = 20
INTERVALS = "part int, first bigint, last bigint"


def merged(intervals: DataFrame, by: list[str]) -> DataFrame:
    """``by, first, last``: intervals that overlap or adjoin become one."""
    ordered = Window.partitionBy(*by).orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return (intervals.withColumn("starts", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
            .withColumn("island", island).groupBy(*by, "island")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("island"))


def with_positions(taken: DataFrame, positions: DataFrame) -> DataFrame:
    """The intervals ``taken`` together with the single ``positions`` (``part, at``); null positions are passed over."""
    single = positions.where("at IS NOT NULL").select("part", F.col("at").alias("first"), F.col("at").alias("last"),
                                                      F.shiftright("at", BLOCK_BITS).alias("block"))
    return merged(taken.unionByName(merged(single, ["part", "block"]).drop("block")), ["part"]).select("part", "first", "last")


def untaken(rows: DataFrame, part: Column, at: Column, taken: DataFrame) -> DataFrame:
    """Rows whose position is in none of the intervals; rows without a position stay."""
    blocks = F.sequence(F.shiftright("first", BLOCK_BITS), F.shiftright("last", BLOCK_BITS))
    spread = taken.select(F.col("part").alias("_part"), "first", "last", F.explode(blocks).alias("_block"))
    here = (F.shiftright(at, BLOCK_BITS) == F.col("_block")) & (part == F.col("_part"))
    return rows.join(spread, here & at.between(F.col("first"), F.col("last")), "left_anti")


def take_once(batch: DataFrame, batch_id: int, path: str, part: Column, at: Column,
              take: Callable[[DataFrame], None]) -> None:
    """Hand ``take`` the rows of a micro-batch that no earlier batch had, and remember the batch's positions.

    ``part`` (int) and ``at`` (bigint) are a record's position. Copies within the batch are left to ``take``. The intervals of each batch
    lie in their own folder under ``path``. A batch that is run again after a crash starts from those of the batch
    before it, so ``take`` gets the same rows again and has to replace what it wrote.
    """
    spark, before = batch.sparkSession, f"{path}/after-{batch_id - 1}"
    taken = (storage.read_table(spark, before, INTERVALS) if storage.exists(spark, before)
             else spark.createDataFrame([], INTERVALS))
    take(untaken(batch, part, at, taken))
    positions = batch.select(part.cast("int").alias("part"), at.cast("bigint").alias("at"))
    with_positions(taken, positions).coalesce(1).write.mode("overwrite").parquet(f"{path}/after-{batch_id}")
