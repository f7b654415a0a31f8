"""Remove long passages that an earlier document already has, by recompression.

Rounds of renaming shrink every text. In each round a symbol is a left or a right one by its name; a
left one followed by a right one becomes a pair, and what is left over and repeats becomes a run. The
name of a pair or run is a hash of its parts, so all tasks give equal passages the same names without a
common dictionary. Whether symbols merge depends only on their nearest neighbours. Each symbol
carries the range of words that decided on it, so a passage that holds this range has that symbol in every document.

Symbols serve twice. One of ``span`` words or more stands for a whole passage: where an earlier document
has it too, the passage is a repeat. Elsewhere, each window of ``span`` words is known by one phrase of
three symbols that it decides by itself: the one with the lowest name. Only windows whose phrase occurs in
several documents are compared word for word, by their 128-bit names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.common import stored
from shoplens.sources.tables import load

SPAN = 50
#: Bytes of text that are renamed at once; a longer text is one block by itself.
BLOCK_BYTES = 1 << 20
#: Rounds whose symbols tell windows apart: the fourth, and words for windows that it leaves in one piece.
TOLD_BY = (4, 0)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return x ^ x >> np.uint64(33)


#: ASCII white space, and random numbers for each byte at each of 64 places.
WHITE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
BYTES = _mixed(np.arange(1, 2 * 64 * 256 + 1, dtype=np.uint64)).reshape(2, -1)
PAIR, RUN, SIDE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), 0x165667B19E3779F9


def _joined(a: np.ndarray, b: np.ndarray, kind: np.uint64) -> np.ndarray:
    """The name of two parts in this order."""
    return _mixed(_mixed(a ^ kind) + b)


def word_names(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two rows of 64-bit hashes, one column per word, and the number of the text that each word is in.

    ``text`` holds the bytes of all texts, which begin at ``starts``. A word's name is the sum of a random number for
    each of its bytes and their places.
    """
    solid = ~WHITE[text]
    begins = np.append(True, ~solid[:-1]) if len(text) else solid
    begins[starts[starts < len(text)]] = True
    at = np.flatnonzero(solid)
    first = np.flatnonzero(begins[at])
    size = np.diff(np.append(first, len(at)))
    place = np.arange(len(at), dtype=np.int32) - np.repeat(first.astype(np.int32), size)
    code = text[at] + ((place & 63) << 8)
    far = (2 * (place >> 6) + 1).astype(np.uint64) if size.max(initial=0) > 64 else np.uint64(1)
    names = [np.add.reduceat(table.take(code) * far, first) if len(first) else table[:0] for table in BYTES]
    return np.stack(names), np.searchsorted(starts, at[first], "right") - 1


class Symbols:
    """The symbols that some texts consist of after a number of rounds.

    ``start`` and ``end`` are the words that a symbol stands for, ``low`` and ``high`` those that decided on it.
    ``edge`` marks the gaps before, between and after the texts, which never merge.
    """

    def __init__(self, name, start, end, low, high, edge):
        self.name, self.start, self.end, self.low, self.high, self.edge = name, start, end, low, high, edge

    def renamed(self, number: int) -> tuple[Symbols, np.ndarray]:
        """The symbols after one more round, and which of them are new."""
        name, edge, n = self.name, self.edge, len(self.edge)
        right = (name[0] * np.uint64(SIDE**number % 2**64)).view(np.int64) < 0
        pair = ~right[:-1] & right[1:] & ~edge[:-1] & ~edge[1:]
        second = np.append(False, pair)
        free = ~(np.append(pair, False) | second | edge)
        alike = (name[0, 1:] == name[0, :-1]) & (name[1, 1:] == name[1, :-1])
        first = np.flatnonzero(~(second | np.append(False, alike & free[:-1] & free[1:])))
        last = np.append(first[1:], n) - 1
        paired, count = np.append(pair, False)[first], last - first + 1

        # A symbol or run that stays by itself does so because of its neighbours. If one of them has the same name, that
        # one is part of a pair, which its other neighbour decides.
        alone = ~paired & ~edge[first]
        before = np.where(alone, first - 1 - np.append(False, alike)[first], first)
        after = np.where(alone, last + 1 + np.append(alike, False)[last], last)
        new, runs, pairs = name.take(first, axis=1), np.flatnonzero(~paired & (count > 1)), np.flatnonzero(paired)
        new[:, pairs] = _joined(new.take(pairs, axis=1), name.take(last[pairs], axis=1), PAIR)
        new[:, runs] = _joined(new[:, runs], count[runs].astype(np.uint64), RUN)
        return Symbols(new, self.start[first], self.end[last], self.low[before], self.high[after], edge[first]), count > 1


def signs(words: np.ndarray, edge: np.ndarray, span: int) -> list[np.ndarray]:
    """``name`` (two rows), ``start``, ``length`` and ``whole`` of what tells long repeats in some texts.

    With ``whole``, the name stands for the ``length`` words from ``start``. Otherwise its first row is the
    phrase of the ``length`` windows that start there and after it.
    """
    at = np.arange(len(edge), dtype=np.int32)
    rounds = [Symbols(words, at, at + 1, at, at + 1, edge)]
    least = int(edge.sum() + (edge[:-1] & ~edge[1:]).sum())  # each text is one symbol
    found = []
    while len(rounds[-1].edge) > least:
        now, new = rounds[-1].renamed(len(rounds))
        rounds.append(now)
        size = now.end - now.start
        long = np.flatnonzero(new & (size >= span))
        found.append((now.name.take(long, axis=1), now.start[long], size[long]))
    whole = sum(len(start) for _, start, _ in found)

    gaps = np.append(0, np.cumsum(edge))
    windows = np.flatnonzero(gaps[span:] == gaps[:-span]).astype(np.int32) if len(edge) >= span else at[:0]
    lowest, left = np.zeros(len(windows), np.uint64), np.arange(len(windows))
    for now in [rounds[r] for r in TOLD_BY if r < len(rounds)]:
        first, last = now.name[0][:-2], now.name[0][2:]
        phrases = [_joined(_joined(first, now.name[0][1:-1], PAIR), last, PAIR)]
        while 2 ** len(phrases) < span:  # the lowest of two, four, ... phrases from each place on
            half = min(2 ** len(phrases) // 2, len(first))
            phrases.append(np.minimum(phrases[-1], np.append(phrases[-1][half:], phrases[-1][len(first) - half:])))
        begin = np.searchsorted(now.low[:-2], windows[left])
        count = np.searchsorted(now.high[2:], windows[left] + span, "right") - begin
        inside = count > 0
        begin, count = begin[inside], count[inside]
        power = np.frexp(count)[1] - 1
        phrases = np.stack(phrases)
        lowest[left[inside]] = np.minimum(phrases[power, begin], phrases[power, begin + count - (1 << power)])
        left = left[~inside]
    first = np.flatnonzero(np.append(True, (np.diff(windows) > 1) | (lowest[1:] != lowest[:-1]))[:len(windows)])
    found.append((np.stack([lowest[first], np.zeros(len(first), np.uint64)]), windows[first],
                  np.diff(np.append(first, len(windows)))))
    return [np.concatenate([f[i] for f in found], axis=-1) for i in range(3)] + [np.arange(whole + len(first)) < whole]


def window_names(words: np.ndarray, span: int) -> np.ndarray:
    """Names of all windows of ``span`` words, each made of names of half its length."""
    names, size = words, 1
    while size < span:
        step = min(size, span - size)
        names = _joined(names[:, :-step], names[:, step:], PAIR)
        size += step
    return names


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with up to ``BLOCK_BYTES`` of text, names of their words, edges, and where each text starts."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data, first = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
        while first < batch.num_rows:
            after = max(first + 1, int(np.searchsorted(begins, begins[first] + BLOCK_BYTES, "right")) - 1)
            words, text = word_names(data[begins[first]:begins[after]], begins[first:after] - begins[first])
            # One edge before each text, and one after the last.
            edge, at = np.ones(len(text) + after - first + 1, bool), np.arange(len(text)) + text + 1
            edge[at] = False
            names = np.zeros((2, len(edge)), np.uint64)
            names[:, at] = words
            yield batch.slice(first, after - first), names, edge, np.flatnonzero(edge)[:-1] + 1
            first = after


def _output(rows: pa.RecordBatch, row: np.ndarray, names: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """Found names with the id and key of their documents."""
    return pa.RecordBatch.from_pydict({
        "a": names[0].view(np.int64), "b": names[1].view(np.int64), "doc_id": rows["doc_id"].take(pa.array(row)),
        "key": rows["key"].take(pa.array(row)), **more})


def _signs(span: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, edge, starts in _blocks(batches):
            names, start, length, whole = signs(words, edge, span)
            row = np.searchsorted(starts, start, "right") - 1
            yield _output(rows, row, np.ascontiguousarray(names), start=(start - starts[row]).astype(np.int32),
                          length=length.astype(np.int32), whole=whole)
    return find


def _marked(ranges: pa.Scalar, size: int, cut: int = 0) -> np.ndarray:
    """Which of ``size`` places lie in any of the ranges ``start, length``, each shorter by ``cut``."""
    start, length = (ranges.values.field(i).to_numpy() for i in (0, 1))
    ends = np.minimum(start + length - cut, size)
    edges = np.bincount(np.minimum(start, size), minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def _unknown(span: int) -> Callable:
    """The ranges of ``open`` with any window that isn't part of a passage already known as a repeat."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ranges = [np.empty(0, bool)], batch["open"].flatten()
            for known, windows in zip(batch["known"], batch["open"]):
                start, length = (windows.values.field(i).to_numpy() for i in (0, 1))
                told = np.append(0, np.cumsum(_marked(known, max(start + length, default=0), span - 1)))
                found.append(told[start + length] - told[start] < length)
            row, left = pc.list_parent_indices(batch["open"]), pa.array(np.concatenate(found))
            yield pa.RecordBatch.from_arrays(
                [c.filter(left) for c in (batch["doc_id"].take(row), batch["key"].take(row), *ranges.flatten())],
                ["doc_id", "key", "start", "length", "a", "later"])
    return find


def _windows(span: int) -> Callable:
    """Names of the windows in the ranges ``open``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, edge, starts in _blocks(batches):
            sizes = np.diff(np.append(starts, len(edge))) - 1
            found = [np.flatnonzero(_marked(windows, size)) for windows, size in zip(rows["open"], sizes)]
            row, at = np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found)
            names = window_names(words, span)[:, starts[row] + at]
            yield _output(rows, row, np.ascontiguousarray(names), start=at.astype(np.int32))
    return find


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in ``repeats``."""
    for batch in batches:
        out = []
        for text, ranges in zip(batch["text"], batch["repeats"]):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            gone = _marked(ranges, len(words)) if ranges.is_valid else np.zeros(len(words), bool)
            kept = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
            out.append((len(words), int(gone.sum()), b" ".join(kept)))
        n_words, n_removed, texts = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
            "kept": pa.array(texts, pa.binary()).cast(pa.string())})


def without_repeats(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Words are what ASCII white space separates. A word goes if it lies in a window of ``span``
    words that also starts in a document with a smaller id, before anything is removed.
    ``kept`` has the other words, with one space between them. Null, empty and short texts lose
    nothing. A row without id loses nothing and takes nothing from others; rows with
    the same id take nothing from each other.
    """
    keys = ["doc_id", "key"]
    rows = docs.select("doc_id", F.hash("text").alias("key"), "text")
    named = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()), docs.schema["doc_id"],
                          T.StructField("key", T.IntegerType()), T.StructField("start", T.IntegerType())])
    found = stored(rows.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        _signs(span), T.StructType([*named.fields]).add("length", "integer").add("whole", "boolean")), "repeats")
    place, later = F.struct("start", "length"), F.col("first") < F.col("doc_id")
    clues = stored(found.join(_shared(found), ["a", "b"]).groupBy(*keys).agg(
        F.collect_list(F.when(F.col("whole") & later, place)).alias("known"),
        F.collect_list(F.when(~F.col("whole"), F.struct("start", "length", "a", later.alias("later")))).alias("open")), "repeats")

    # The first document with a phrase tells its windows only if a later one asks for them.
    ranges = T.StructType([docs.schema["doc_id"]]).add("key", "integer").add("start", "integer").add("length", "integer")
    asked = stored(clues.mapInArrow(_unknown(span), ranges.add("a", "long").add("later", "boolean")), "repeats")
    open_ranges = (asked.join(asked.where("later").select("a").distinct(), "a", "left_semi")
                   .groupBy(*keys).agg(F.collect_list(place).alias("open")))
    windows = stored(rows.join(open_ranges, keys).mapInArrow(_windows(span), named), "repeats")
    again = windows.join(_shared(windows), ["a", "b"]).where(later).select(*keys, "start", F.lit(span).alias("length"))
    repeats = (clues.select(*keys, F.inline("known")).unionByName(again)
               .groupBy(*keys).agg(F.collect_list(place).alias("repeats")))
    out = T.StructType([docs.schema["doc_id"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return rows.join(repeats, keys, "left").select("doc_id", "text", "repeats").mapInArrow(_kept, out)


def _shared(names: DataFrame) -> DataFrame:
    """Names that several documents have, with the smallest id among these.

    Stored, so that Spark can split the join of a name that very many documents have.
    """
    return stored(names.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                  .where("first < last").drop("last"), "repeats")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every stored document that repeat a passage of an earlier one, and a digest of what is left."""
    return without_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
