"""Find benchmark passages in training documents, and drop the documents that hold them.

Benchmark items are cut into windows of ``WINDOW`` words; a hash set of them goes to every task,
and each document is looked through once. A window can only start where that many
words in a row are words of the benchmark, so most places are never looked up.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import stored, words_of
from shoplens.sources.tables import load

WINDOW = 13
#: Bytes of benchmark text whose windows are sent to the tasks at once.
SENT_AT_ONCE = 16 << 20
FOUND = "n_words bigint, places array<int>, items array<string>"


class Windows:
    """The windows of some benchmark items, for looking up in documents."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.number: dict[bytes, int] = {}
        self.holders: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            words = np.array([self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)], np.int32)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.holders.setdefault(size, {}).setdefault(words[i:i + size].tobytes(), set()).add(item)

    def find(self, text: bytes | None) -> tuple[int, list[int], list[str]]:
        """Number of words, places of the words inside any window, and the items whose windows occur."""
        words = words_of(text)
        n = len(words)
        known = np.fromiter(map(self.number.get, words, repeat(0)), np.int32, n)
        before = np.append(0, np.cumsum(known > 0))
        edges, items = np.zeros(n + 1, np.int32), set()
        for size, holders in self.holders.items():
            for i in np.flatnonzero(before[size:] - before[:-size] == size) if n >= size else ():
                if held := holders.get(known[i:i + size].tobytes()):
                    items |= held
                    edges[i] += 1
                    edges[i + size] -= 1
        return n, np.flatnonzero(np.cumsum(edges[:-1])).tolist() if items else [], sorted(items)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, sent_at_once: int = SENT_AT_ONCE) -> DataFrame:
    """Rows of ``docs`` as ``row``, with ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. A word is hit if it lies inside an occurrence of
    ``window`` successive words of an item, or of a whole item with fewer words. ``items`` are the
    sorted ids, as text, of the items that occur; an item without id counts under an empty id.
    A document is contaminated if a twentieth of its words or more is hit. Null and empty texts,
    of either table, have no words. A benchmark too large for one set is looked up in parts,
    one after the other.
    """
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                                 F.col("text").cast("binary").alias("text")).where("text is not null")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // sent_at_once
    out = docs.select(F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"),
                      F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        mine = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        windows = docs.sparkSession.sparkContext.broadcast(Windows([(r.item, bytes(r.text)) for r in mine.collect()], window))
        out = _looked_up(stored(out, "benchmark") if part else out, windows)
    n_hit = F.size("places").cast("bigint")
    return out.select("row", "n_words", n_hit.alias("n_hit"), F.array_sort("items").alias("items"),
                      ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def _looked_up(out: DataFrame, windows) -> DataFrame:
    """Add what one part of the benchmark finds."""
    @F.pandas_udf(FOUND)
    def find(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([windows.value.find(t) for t in text], columns=["n_words", "places", "items"])

    return (out.withColumn("found", find(F.col("row.text").cast("binary")))
            .select("row", "found.n_words", F.array_union("places", "found.places").alias("places"),
                    F.array_union("items", "found.items").alias("items")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` that are not contaminated, unchanged."""
    return benchmark_hits(docs, benchmark, **options).where(~F.col("contaminated")).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, benchmark words and benchmark items of every stored document."""
    hits = benchmark_hits(load(spark, data_dir, "documents").select("doc_id", "text"), load(spark, data_dir, "benchmark"))
    return hits.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
