"""Group spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such an edit
changes a word's letter counts by one up, one down, or both, so near words lie close together as
vectors of letter counts. A k-d tree per word length cuts these vectors into cells of bounded size, which are dealt to the
tasks. Each word searches the trees of its own length and of words one letter longer, enters only
cells that one edit can reach, and is compared letter by letter with the words found there.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import stored
from shoplens.sources.tables import load

RUNS = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 6, 5
#: A near word must be this many times as frequent to be a word's usual form.
TIMES = 5
#: One in so many words of the documents loses a letter, as if it were misspelt.
MISSPELT = 199
#: Words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 300_000
#: Words that a cell is meant to hold, and words that the cells' borders are chosen by.
CELL_WORDS, SAMPLE_WORDS = 2_000, 200_000
#: Words of a cell that are compared without another cut.
LEAF_WORDS = 32
#: A letter may still go up or down by one; no letter may.
ANY, NONE = -1, -2


def misspelt(run: str, seed: int) -> str:
    """A run of letters, one in ``MISSPELT`` of them without one letter; ``seed`` is the CRC-32 of what names the document."""
    h = zlib.crc32(run.encode(), seed)
    at = h % len(run)
    return run if h % MISSPELT else run[:at] + run[at + 1:]


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n``: the words of all texts that are long and frequent enough, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                seed = zlib.crc32(f"{doc_id}:".encode())
                for run, n in Counter(RUNS.findall((text.as_py() or b"").lower().decode())).items():
                    if len(run) >= least_letters and len(word := misspelt(run, seed)) >= least_letters:
                        total[word] += n
                if len(total) >= COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"),
                        F.col("text").cast("binary").alias("text"))
    return (texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return np.array([list(map(ord, w)) for w in words], np.int32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each of the letters a-z and U+00C0 to U+00FF."""
    letter = np.where(codes < 128, codes - ord("a"), codes - 0xC0 + 26)
    counts = np.zeros((len(codes), 26 + 64), np.int16)
    np.add.at(counts, (np.arange(len(codes))[:, None], letter), 1)
    return counts


class Tree:
    """A k-d tree over letter counts: leaves of up to ``size`` words, or of words that all have the same counts."""

    def __init__(self, counts: np.ndarray, size: int, rows: np.ndarray | None = None, number: list[int] | None = None):
        rows = np.arange(len(counts)) if rows is None else rows
        number = [0] if number is None else number
        self.rows, self.letter, self.number = rows, None, number[0]
        mine = counts[rows]
        if len(rows) > size:
            # The letter and the limit that cut the words most evenly.
            limits = np.median(mine, axis=0).astype(np.int16)
            options = [(abs(2 * (mine <= limits - low).sum(axis=0) - len(rows)), low) for low in (0, 1)]
            uneven, letter, low = min((int(off.min()), int(off.argmin()), low) for off, low in options)
            if uneven < len(rows):
                self.letter, self.limit = letter, int(limits[letter]) - low
                below = mine[:, letter] <= self.limit
                self.below = Tree(counts, size, rows[below], number)
                self.above = Tree(counts, size, rows[~below], number)
                return
        number[0] += 1

    def reached(self, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[Tree, np.ndarray]]:
        """Leaves, each with the rows of ``counts`` that reach it if one letter may go up (``ANY``) and one down."""
        rows = np.arange(len(counts))
        yield from self._reached(counts, rows, np.full(len(rows), up), np.full(len(rows), down))

    def _reached(self, counts, rows, up, down):
        if not len(rows):
            return
        if self.letter is None:
            yield self, rows
            return
        here = counts[rows, self.letter] + (up == self.letter) - (down == self.letter)
        above = here > self.limit
        falls, rises = above & (here == self.limit + 1) & (down == ANY), ~above & (here == self.limit) & (up == ANY)
        go = ~above | falls
        yield from self.below._reached(counts, rows[go], up[go], np.where(falls, self.letter, down)[go])
        go = above | rises
        yield from self.above._reached(counts, rows[go], np.where(rises, self.letter, up)[go], down[go])


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or one more letter, turns each word of ``short`` into that of ``long``."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    first = np.cumprod(short == long[:, :-1], axis=1).sum(axis=1)
    last = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return first + last >= short.shape[1]


def near_in_cell(words: list[str], asking: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``asking`` and ``words`` of all pairs of near words; each list has words of one length."""
    long, short = letters(words), letters(asking)
    counts, wanted = letter_counts(long), letter_counts(short)
    found = [(np.empty(0, int), np.empty(0, int))]
    for leaf, rows in Tree(counts, LEAF_WORDS).reached(wanted, ANY, ANY if long.shape[1] == short.shape[1] else NONE):
        # The box around a leaf's words keeps most of those away that its borders let in.
        here = wanted[rows]
        low, high = counts[leaf.rows].min(axis=0), counts[leaf.rows].max(axis=0)
        rows = rows[(np.maximum(low - here, 0) + np.maximum(here - high, 0)).sum(axis=1) <= 2]
        for part in np.array_split(rows, 1 + len(rows) // 4096):
            close = np.abs(wanted[part][:, None] - counts[leaf.rows][None]).sum(axis=2) <= 2
            a, b = np.nonzero(close)
            a, b = part[a], leaf.rows[b]
            right = one_edit(short[a], long[b])
            found.append((a[right], b[right]))
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every word of ``words`` (``word``, ``n``) with each of its near words."""
    spark = words.sparkSession
    held = dict(words.groupBy(F.length("word")).count().where(F.col("count") > CELL_WORDS).collect())
    # Only borders come from the sample; every word is dealt to a cell.
    sample: dict[int, list[str]] = {}
    one_in = 1 + sum(held.values()) // SAMPLE_WORDS
    some = words.where(F.length("word").isin(list(held)) & (F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0))
    for (word,) in some.select("word").collect():
        sample.setdefault(len(word), []).append(word)
    trees = spark.sparkContext.broadcast({
        size: Tree(letter_counts(letters(mine)), max(1, CELL_WORDS * len(mine) // held[size]))
        for size, mine in sample.items()})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, list[int]] = {}
            for i, word in enumerate(batch["word"].to_pylist()):
                groups.setdefault(len(word), []).append(i)
            for size, rows in groups.items():
                mine = batch.take(pa.array(rows))
                counts = letter_counts(letters(mine["word"].to_pylist()))
                for target, up, down, asks in ((size, NONE, NONE, False), (size, ANY, ANY, True), (size + 1, ANY, NONE, True)):
                    tree = trees.value.get(target)
                    for leaf, at in tree.reached(counts, up, down) if tree else [(None, np.arange(len(rows)))]:
                        cell = np.full((2, len(at)), [[target], [leaf.number if leaf else 0]], np.int32)
                        yield pa.RecordBatch.from_pydict({
                            "size": cell[0], "cell": cell[1], "asks": np.full(len(at), asks),
                            "word": mine["word"].take(pa.array(at)), "n": mine["n"].take(pa.array(at))})

    def compare(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        there = cell.filter(pa.array(~asks))
        words, n = there["word"].to_pylist(), there["n"].to_numpy()
        out = [[], [], [], []]
        asking = cell.filter(pa.array(asks))
        asked, m = asking["word"].to_pylist(), asking["n"].to_numpy()
        sizes = np.array([len(w) for w in asked], int)
        for size in np.unique(sizes) if words else ():
            at = np.flatnonzero(sizes == size)
            a, b = near_in_cell(words, [asked[i] for i in at])
            a = at[a]
            pairs = [asked[i] for i in a], m[a].tolist(), [words[i] for i in b], n[b].tolist()
            for column, values in zip(out, pairs):
                column += values
            if size < len(words[0]):  # words of one length find each other from both sides
                for column, values in zip(out, pairs[2:] + pairs[:2]):
                    column += values
        return pa.table(dict(zip(("word", "n", "near", "near_n"), map(pa.array, out, (pa.string(), pa.int64()) * 2))))

    dealt = words.mapInArrow(deal, "size int, cell int, asks boolean, word string, n bigint")
    return dealt.groupBy("size", "cell").applyInArrow(compare, "word string, n bigint, near string, near_n bigint")


def spelling_forms(words: DataFrame, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word``, ``n``).

    A word's form is its most frequent near word, the first in code-point order of several, if
    it is at least ``times`` as frequent; else null. ``root`` is where forms lead in the end, the word
    itself if it has none. ``words`` has each word once; without any, the result is empty.
    """
    most = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    usual = F.col("most.form_n") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("most")).alias("to")), "spelling")
    roots = near.where("to IS NOT NULL").select("word", F.col("to.form").alias("root"))
    # Each round doubles the steps followed. Counts grow with every step, so paths are short and have an end.
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "to.form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of the frequent words of the stored documents."""
    return spelling_forms(stored(word_counts(load(spark, data_dir, "documents")), "spelling"))
