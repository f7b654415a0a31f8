"""Mix sources to target weights: which documents to train on, and how often.

Every source has a budget of words. Its documents stand in a random order made from hashes
of their ids; whole passes over the source are taken while they fit the budget, and the last,
partial pass ends at the exact word where the budget is spent. Running sums are
distributed, so one source may hold most of the rows. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import running_sum, stored
from shoplens.sources.tables import load

#: A run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: No source is repeated more often than this.
MAX_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, by name and null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: each source's share, by ``weight``, of the words of all sources.

    A target stops at ``max_passes`` times ``source_size``; what exceeds it goes to the other
    sources by weight, until no target is above its limit. Sources that reach their limit
    first have the least words for their weight, so in that order a running sum finds where
    the limits end. The input has one row per source.
    """
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(max_passes))
    spent, used = F.coalesce(F.sum(limit).over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    # Words per unit of weight if this source and the ones after it were not limited.
    level = (F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - used)
    free = F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level"))
    return (sources.withColumn("_level", level)
            .withColumn("_free", F.first(free, ignorenulls=True).over(fullest.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.coalesce(F.col("_free") * F.col("weight"), limit))
            .drop("_level", "_free"))


def mix(docs: DataFrame, weights=cycled_weights, max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored. ``weights``
    adds a ``weight`` to a table of sources. ``taken`` counts the words to train on, repeats
    included: whole passes over the document, plus its part of the last pass. Within a source
    they add up to the whole words of its target. Empty and null texts have size 0 and nothing is
    taken; null sources form one source; equal rows are taken by equal rules. Reruns agree.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id").alias("key")), "mix")
    sources = targets(weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                          F.count(F.lit(1)).alias("_rows"))), max_passes)
    sources = sources.withColumnRenamed("source", "_source")
    placed = running_sum(sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
                         "source", F.col("_rows"), F.col("size"), ["doc_id", "size"], "_before")
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", budget - passes * F.col("source_size") - F.col("_before")))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (passes * F.col("size") + part).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The training mix itself: rows of ``docs``, each as often as the mix takes it.

    Documents stay whole. The one document at which a source's budget ends is therefore
    rounded: it gets another copy if at least half of its words are within the budget.
    Documents without words are not in the mix. Rows with the same id and size count as copies.
    """
    taken = mix(docs, **options).where("taken > 0").groupBy("doc_id", "size").agg(F.avg("taken").alias("taken"))
    copies = taken.select(F.col("doc_id").alias("id"), F.col("size").alias("words"),
                          F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0")
    return (docs.select(F.struct("*").alias("row"))
            .join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")) & (word_count(F.col("row.text")) == F.col("words")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every stored document when all sources are mixed by the usual weights."""
    return mix(load(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
