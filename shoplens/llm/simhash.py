"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Each text becomes one 64-bit fingerprint. Equal fingerprints are collapsed first, so a text that
is stored a million times is compared once. Fingerprints within ``radius`` bits of each other
agree in at least two of ``radius + 2`` parts; they meet in a bucket for every two parts.
Within buckets, distances are counted for 64 pairs at a time: the fingerprints are turned into
64 bit planes, each plane is compared with itself moved by some rows, and the differences go
into bitwise counters. Words of 64 pairs that are all beyond the radius drop out early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplens.llm.common import stored
from shoplens.operators.components import connected_components
from shoplens.session import run_folder
from shoplens.sources.tables import load

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: A bucket with more fingerprints than this is cut finer, by two more parts.
CROWDED = 20_000
#: Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 16
ALL = np.uint64(2**64 - 1)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is set if it is set
    in more than half of the hashes of all shingles, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), COUNTED_AT_ONCE))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``."""
    @F.pandas_udf(LongType())
    def of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: fingerprint(t, shingle_words)).astype("int64")

    return docs.select("doc_id", of(F.col("text").cast("binary")).alias("fp"))


def _masks(bits: list[int], parts: int) -> list[int]:
    """For every two of ``parts`` equal parts of ``bits``: the signed number with those bits set."""
    cut = [sum(1 << int(b) for b in part) for part in np.array_split(bits, parts)]
    return [m - 2**64 if m >= 2**63 else m for m in (a | b for a, b in combinations(cut, 2))]


def close_pairs(prints: np.ndarray, run: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i, j`` of fingerprints within ``radius`` bits of each other, for all pairs of a run.

    ``run`` names the bucket of each fingerprint; equal names stand together. A few pairs of
    neighbouring buckets may be among them; they are as close as the others.
    """
    n = len(prints)
    words = -(-n // BITS)
    rows = np.zeros((words * BITS, 8), np.uint8)
    rows[:n] = np.ascontiguousarray(prints).view(np.uint8).reshape(n, 8)
    bits = np.unpackbits(rows, axis=1, bitorder="little").T
    planes = np.zeros((BITS, 2 * words + 1), np.uint64)
    planes[:, :words] = np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(np.uint64)

    ends = np.append(np.flatnonzero(run[1:] != run[:-1]) + 1, n)
    left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n) - 1
    reach = np.pad(left, (0, words * BITS - n)).reshape(words, BITS).max(axis=1)
    digits = radius.bit_length()
    found = []
    for lag in range(1, int(left.max(initial=0)) + 1):
        skip, by = divmod(lag, BITS)
        live = np.flatnonzero(reach >= lag)
        # The counters start so high that the bit after the radius-th makes them overflow.
        start = (1 << digits) - 1 - radius
        counters = [np.full(len(live), ALL if start >> d & 1 else 0, np.uint64) for d in range(digits)]
        beyond = np.zeros(len(live), np.uint64)
        for b, plane in enumerate(planes):
            moved = plane[live + skip] >> np.uint64(by)
            if by:
                moved |= plane[live + skip + 1] << np.uint64(BITS - by)
            carry = plane[live] ^ moved
            for d in range(digits):
                counters[d], carry = counters[d] ^ carry, counters[d] & carry
            beyond |= carry
            if b % 8 == 7:
                keep = beyond != ALL
                if not keep.all():
                    live, beyond, counters = live[keep], beyond[keep], [c[keep] for c in counters]
                if not len(live):
                    break
        if len(live):
            word, bit = np.nonzero(np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            i = live[word] * BITS + bit
            found.append((i[i + lag < n], lag))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([i for i, _ in found]), np.concatenate([i + lag for i, lag in found])


def first_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the first place that the pairs ``a, b`` link it to, directly or not."""
    first = np.arange(n)
    while len(a):
        np.minimum.at(first, np.maximum(first[a], first[b]), np.minimum(first[a], first[b]))
        while (first[first] != first).any():
            first = first[first]
        apart = first[a] != first[b]
        a, b = a[apart], b[apart]
    return first


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of sorted buckets: at most one per fingerprint and bucket."""
    def linked(table: pa.Table) -> pa.RecordBatch:
        prints = table["fp"].to_numpy()
        first = first_linked(len(prints), *close_pairs(prints, table["bucket"].to_numpy(), radius))
        at = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_arrays([pa.array(prints[at]), pa.array(prints[first[at]])], ["a", "b"])

    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch["bucket"].to_numpy()
        last = int(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[-1])
        if last or held and held[-1]["bucket"][-1].as_py() != bucket[0]:  # a bucket ends here
            yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield linked(pa.Table.from_batches(held))


def near_links(prints: DataFrame, radius: int = RADIUS, crowded: int = CROWDED) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints ``fp`` within ``radius`` bits of another.

    A crowded bucket is cut by two parts of its remaining bits in the same way, which loses no link
    and leaves at most as many fingerprints together as the last free bits can tell apart.
    """
    parts = radius + 2
    wide = _masks(list(range(BITS)), parts)
    fine = [_masks([b for b in range(BITS) if not (m >> b) & 1], parts) for m in wide]
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in wide])
    posted = prints.select("fp", F.posexplode(keys).alias("part", "key"))
    shared = posted.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    finer = F.element_at(F.array(*[F.array(*map(F.lit, ms)) for ms in fine]), F.col("part") + 1)
    cut = F.when(F.col("n") <= crowded, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(finer, lambda m: F.col("fp").bitwiseAND(m)))
    buckets = (posted.join(shared, ["part", "key"]).select("fp", "part", "key", F.posexplode(cut).alias("part2", "key2"))
               .select("fp", F.xxhash64("part", "key", "part2", "key2").alias("bucket")))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket", "fp")
            .mapInArrow(lambda batches: _links(batches, radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Null ids are
    passed over when the smallest is sought.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    folder = run_folder(docs.sparkSession, "simhash")
    linked = connected_components(near_links(distinct, radius), folder)
    linked = linked.join(distinct, linked["node"] == distinct["fp"]).select("fp", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = (distinct.join(linked.join(smallest, "component").select("fp", "component_id"), "fp", "left")
               .select("fp", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` without near-duplicates: the one with the smallest id of each component stays.

    Rows with the same id but different texts are told apart by their texts, so none is lost unless
    it is a near-duplicate. Of rows with the same id and text, one stays.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text"), **options).where("doc_id = component_id")
    return (docs.select(F.struct("*").alias("row"), key.alias("key"))
            .join(kept.select(F.col("doc_id").alias("key")), "key", "left_semi").dropDuplicates(["key"]).select("row.*"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every stored document."""
    return near_duplicates(load(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
