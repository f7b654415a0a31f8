"""Approximate nearest neighbours by a permutation index.

A vector is described by its nearest pivots in order. Vectors that lie close see the pivots in a
similar order, so the footrule distance between two orders stands in for the real one.
Each pivot has a file with the place that it takes for every vector. A query adds up the files of its own
pivots, takes the share of vectors with the least distance, and only those are compared exactly.
Vectors and queries are dealt into blocks of bounded size, and every block of queries meets every
block of vectors; the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.common import stored
from shoplens.sources.tables import load

PIVOTS = 256
#: Pivots that describe a vector.
NEAREST_PIVOTS = 64
#: Share of a block's vectors that a query is compared with exactly.
COMPARED = 0.1
#: Fewer vectors than this are all compared.
LEAST_COMPARED = 1_000
VECTOR_BLOCK, QUERY_BLOCK = 16_384, 4_096
NEIGHBOURS = 20
FOUND = "query_id bigint, vec_id bigint, score double"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def closeness(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """One row per vector: ``nearest`` for its nearest pivot, 1 for the last that describes it, 0 for the rest."""
    likeness = vectors @ pivots.T
    near = np.argsort(-likeness, axis=1, kind="stable")[:, :nearest]
    out = np.zeros(likeness.shape, np.uint8)
    np.put_along_axis(out, near, np.arange(nearest, 0, -1, dtype=np.uint8)[None, :near.shape[1]], axis=1)
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  pivots: np.ndarray, k: int, compared: float, nearest: int) -> list[tuple]:
    """``query_id``, ``vec_id`` and ``score`` arrays: the ``k`` best found of this block for each query."""
    # One more component makes vectors and pivots equally long and is zero for queries. So the nearest are those
    # with the largest inner product, long vectors at a wider angle too.
    squares, pivot_squares = (vectors**2).sum(axis=1), (pivots**2).sum(axis=1)
    longest = max(squares.max(), pivot_squares.max())
    pivots = np.column_stack([pivots, np.sqrt(longest - pivot_squares)])
    files = np.ascontiguousarray(closeness(np.column_stack([vectors, np.sqrt(longest - squares)]), pivots, nearest).T)
    take = min(len(ids), max(5 * k, LEAST_COMPARED, int(compared * len(ids))))
    out = []
    for query, query_id, near in zip(queries, query_ids, closeness(np.column_stack([queries, np.zeros(len(queries))]), pivots, nearest)):
        # The footrule distance is a constant less twice this sum over the pivots of both.
        shared = np.zeros(len(ids), np.uint16)
        for pivot in np.flatnonzero(near):
            shared += np.minimum(files[pivot], near[pivot])
        at = np.flatnonzero(shared >= np.partition(shared, len(ids) - take)[len(ids) - take])
        at = at[ids[at] != query_id]
        scores = (vectors[at] * query).sum(axis=1)
        best = np.lexsort((ids[at], -scores))[:k]
        out.append((np.full(len(best), query_id), ids[at][best], scores[best]))
    return out


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return vectors.astype(np.float64).reshape(table.num_rows, -1)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, compared: float = COMPARED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition that picks the rows to
    search for. Every other row is a candidate. Ranks start at 1 and ties go to the smaller id. Vectors
    that are null, zero or not finite take no part, nor do rows without id and vectors of another
    length than most. If fewer than ``k`` candidates exist, all are returned. Rows with the same id
    and vector count once.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                  .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.coalesce(queries, F.lit(False)).alias("asks"),
                          F.col("embedding").alias("vector"), F.xxhash64("embedding").alias("hash"))
                  .dropDuplicates(["vec_id", "hash"]), "neighbours")
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if length is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == length["n"])
    # Of equal vectors, only the k smallest ids besides the query's own can be among the nearest.
    place = F.row_number().over(Window.partitionBy("hash", "vector").orderBy("vec_id"))
    kept = stored(rows.withColumn("place", place).where(F.col("place") <= k + 1).select("vec_id", "vector", "hash"), "neighbours")
    pivots = kept.dropDuplicates(["hash"]).orderBy("hash").limit(PIVOTS).select("vector").toArrow()
    pivots = spark.sparkContext.broadcast(_matrix(pivots))
    n_vectors, n_queries = kept.count(), rows.where("asks").count()

    def dealt(df: DataFrame, mine: str, rows_here: int, others: str, other_blocks: int) -> DataFrame:
        """Deal rows into blocks by id, once for every block of the other side."""
        return (df.withColumn(mine, F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(rows_here)).cast("int"))
                .withColumn(others, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .select("a", "b", "vec_id", "vector"))

    a, b = 1 + n_vectors // VECTOR_BLOCK, 1 + n_queries // QUERY_BLOCK

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_in_block(_matrix(left), left["vec_id"].to_numpy(), _matrix(right), right["vec_id"].to_numpy(),
                              pivots.value, k, compared, NEAREST_PIVOTS) if left.num_rows and right.num_rows else []
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.Table.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = (dealt(rows.where("asks"), "b", b, "a", a).groupBy("a", "b")
             .cogroup(dealt(kept, "a", a, "b", b).groupBy("a", "b")).applyInArrow(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    return nearest_neighbours(load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
