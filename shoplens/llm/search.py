"""Ranked lexical search without random access (the NRA algorithm).

Every part of the documents keeps one list per term, sorted by what the term adds to a document's score. A
search reads its terms' lists from the top, some entries at a time. What it has read of a document is the least
score that the document can have; what unread lists may still add, at most their next entry each, gives the
greatest. It stops when no document whose score is still open can reach the best ones. The best of all parts are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplens.llm.common import stored, words_of
from shoplens.sources.tables import load

BEST = 10
#: Bytes of query text that are searched for at once.
SENT_AT_ONCE = 4 << 20
#: Entries of the documents that one set of lists is made of.
LISTED_AT_ONCE = 1 << 22
#: Entries that a search reads of each list first; it doubles them each time.
READ_FIRST = 64


def weight(documents: int, holding: int) -> int:
    """What a term counts that ``holding`` of ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(tf: np.ndarray, size: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What one unit of weight adds to documents of ``size`` terms that have a term ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * size * documents // terms))


def best_by_reading(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over all lists, and these sums; ties go to the smaller number.

    A list has the numbers of documents and what it adds to each, the most first. Documents that
    get nothing are left out.
    """
    lists = [(docs, adds) for docs, adds in lists if len(docs) and adds[0] > 0]
    least, seen = np.zeros(documents, np.int64), np.zeros((documents, len(lists)), bool)
    read, step = 0, READ_FIRST
    # Documents met so far that may still be among the best. Others can't return.
    open_docs = np.empty(0, np.int64)
    while True:
        met = []
        for i, (docs, adds) in enumerate(lists):
            some = docs[read:read + step]
            least[some] += adds[read:read + step]
            seen[some, i] = True
            met.append(some)
        read, step = read + step, 2 * step
        coming = np.array([adds[read] if read < len(adds) else 0 for _, adds in lists], np.int64)
        open_docs = np.union1d(open_docs, np.concatenate(met)) if met else open_docs
        sums = least[open_docs]
        limit = np.partition(sums, -k)[-k] if len(sums) >= k else 0
        most = sums + coming.sum() - seen[open_docs] @ coming
        stay = most >= limit
        open_docs, sums, most = open_docs[stay], sums[stay], most[stay]
        unmet = coming.sum()
        if unmet == 0 or unmet < limit and (sums == most).all():
            break
    best = np.lexsort((open_docs, -sums))[:k]
    best = best[sums[best] > 0]
    return open_docs[best], sums[best]


def _postings(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document with any term: how many it has, and which of the searched terms how often."""
    for batch in batches:
        sizes, terms, counts = [], [], []
        for text in batch["text"]:
            words = words_of(text.as_py())
            found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
            term, count = np.unique(found[found >= 0], return_counts=True)
            sizes.append(len(words))
            terms.append(term)
            counts.append(count)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "size": pa.array(sizes, pa.int64()), "terms": pa.array(terms, pa.list_(pa.int32())),
            "counts": pa.array(counts, pa.list_(pa.int64()))}).filter(pc.greater(pa.array(sizes, pa.int64()), 0))


def _searched(table: pa.Table, queries: list[dict[int, int]], documents: int, terms: int, k: int) -> pa.RecordBatch:
    """The best documents of one part for every query; a query has the weight of each of its terms."""
    table = table.take(pc.sort_indices(table, [("doc_id", "ascending")])).combine_chunks()
    held = table["terms"].combine_chunks()
    doc, term = pc.list_parent_indices(held).to_numpy(), held.flatten().to_numpy()
    adds = impacts(table["counts"].combine_chunks().flatten().to_numpy(), table["size"].to_numpy()[doc], documents, terms)
    order = np.lexsort((-adds, term))
    doc, term, adds = doc[order], term[order], adds[order]
    at = {int(t): slice(a, b) for t, a, b in zip(*_runs(term))}
    query, found, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for number, weights in enumerate(queries):
        best, sums = best_by_reading([(doc[at[t]], w * adds[at[t]]) for t, w in weights.items() if t in at], len(table), k)
        query += [number] * len(best)
        found.append(best)
        scores.append(sums)
    return pa.RecordBatch.from_pydict({
        "query": pa.array(query, pa.int32()), "doc_id": table["doc_id"].combine_chunks().take(pa.array(np.concatenate(found))),
        "score": np.concatenate(scores)})


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value with where it begins and ends."""
    begins = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])[:len(sorted_values)])
    return sorted_values[begins], begins, np.append(begins[1:], len(sorted_values))


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, sent_at_once: int = SENT_AT_ONCE) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each text of ``queries`` best.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are ignored.
    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A term adds to a
    document's score by its weight, how often the document has it and how long the document is, once for each time that
    the query has it. Only scores above 0 count; ranks start at 1 and ties go to the smaller ``doc_id``,
    rows without id last. Null and empty texts have no terms. Rows that repeat an item's id and text
    are one query; other texts under the same id are queries of their own. Queries of any number are
    searched for in parts, one after the other.
    """
    queries = (queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
               .dropDuplicates(["item_id", "text"]))
    parts = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // sent_at_once
    out = None
    for part in range(parts):
        mine = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _ranked(docs, [(row.item_id, Counter(words_of(bytes(row.text)))) for row in mine], k, queries.schema["item_id"])
        out = found if out is None else out.unionByName(found)
    return out


def _ranked(docs: DataFrame, queries: list[tuple], k: int, item_id: T.StructField) -> DataFrame:
    """The best documents for one part of the queries."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(terms for _, terms in queries))))}
    sent = spark.sparkContext.broadcast(numbers)
    doc_id = docs.schema["doc_id"]
    postings = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _postings(batches, sent.value),
        T.StructType([doc_id]).add("size", "long").add("terms", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.LongType()))),
        "search")
    documents, terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One number for each term of the queries.
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weighed = spark.sparkContext.broadcast(
        [{numbers[t]: n * weight(documents, holding[numbers[t]]) for t, n in found.items() if numbers[t] in holding}
         for _, found in queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch["terms"].flatten())
            if entries >= LISTED_AT_ONCE:
                yield _searched(pa.Table.from_batches(held), weighed.value, documents, terms, k)
                held, entries = [], 0
        if entries:
            yield _searched(pa.Table.from_batches(held), weighed.value, documents, terms, k)

    best = postings.mapInArrow(search, T.StructType([T.StructField("query", T.IntegerType()), doc_id]).add("score", "long"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)],
                                  T.StructType([T.StructField("query", T.IntegerType()), item_id]))
    return (best.withColumn("rank", place).where(F.col("rank") <= k).join(items, "query")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents that match each benchmark item best."""
    return ranked_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
