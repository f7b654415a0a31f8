"""Find licence texts and notices in documents by the Dice coefficient over word bigrams.

Texts are reduced to lower-case words. A passage as long as a template (or the whole text, if that
is shorter) matches if the bigrams of both agree in a large enough share. A text that is too
short for a template, or has too few of its bigrams anywhere, can't reach that share; such
templates are dropped before any passage is compared, which leaves most texts with none.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import words_of
from shoplens.llm.licence_texts import templates
from shoplens.sources.tables import load

MIN_DICE = 0.8
FOUND = "array<struct<licence: string, dice: double, first_word: int, n_words: int>>"


class Templates:
    """Licence templates as bags of word bigrams."""

    def __init__(self, texts: list[tuple[str, str]], min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        self.names = [name for name, _ in texts]
        words = [words_of(text.encode()) for _, text in texts]
        self.number = {w: i + 1 for i, w in enumerate(sorted({w for ws in words for w in ws}))}
        self.bags = [Counter(self.bigrams(ws).tolist()) for ws in words]
        self.sizes = np.array([sum(bag.values()) for bag in self.bags])
        self.known = np.array(sorted(set().union(*self.bags)))
        self.within = np.array([[code in bag for bag in self.bags] for code in self.known.tolist()])

    def bigrams(self, words: list[bytes]) -> np.ndarray:
        """One number per bigram; 0 if one of its words is in no template."""
        n = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        return np.where((n[:-1] > 0) & (n[1:] > 0), n[:-1] * (len(self.number) + 1) + n[1:], 0)

    def dice(self, template: int, passage: np.ndarray) -> float:
        """Dice coefficient of a template and a passage, both as bags of bigrams."""
        common = sum((self.bags[template] & Counter(passage.tolist())).values())
        return 2 * common / (self.sizes[template] + len(passage))

    def find(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """``(licence, dice, first word, number of words)`` of the passages that match, in order.

        Of passages that overlap, the one with the larger coefficient stays, then the longer one.
        """
        codes = self.bigrams(words_of(text))
        at = np.flatnonzero(codes)
        at = at[np.isin(codes[at], self.known)]
        if not len(at):
            return []
        rows = self.within[np.searchsorted(self.known, codes[at])]
        length = np.minimum(self.sizes, len(codes))
        needed = self.min_dice * (self.sizes + length) / 2  # common bigrams that the coefficient asks for
        found = []
        for t in np.flatnonzero((length >= needed) & (rows.sum(axis=0) >= needed)):
            hits = np.zeros(len(codes) + 1, np.int64)
            hits[at[rows[:, t]] + 1] = 1
            hits = np.cumsum(hits)
            inside = hits[length[t]:] - hits[:-length[t]]
            for i in np.flatnonzero(inside >= needed[t]).tolist():
                dice = self.dice(t, codes[i:i + length[t]])
                if dice >= self.min_dice:
                    found.append((self.names[t], dice, i, int(length[t]) + 1))
        kept = []
        for match in sorted(found, key=lambda m: (-m[1], -m[3], m[2], m[0])):
            if all(match[2] + match[3] <= k[2] or k[2] + k[3] <= match[2] for k in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m[2])


def licences_in(text: Column, spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> Column:
    """Array of the licence passages of a whole text: licence, coefficient, first word and length in words.

    ``texts`` are ``(licence, template)`` pairs; by default, those of well-known licences. The array is
    empty for null and empty texts and for texts without a match.
    """
    sent = spark.sparkContext.broadcast(Templates(texts or templates()))

    @F.pandas_udf(FOUND)
    def find(column: pd.Series) -> pd.Series:
        names = ("licence", "dice", "first_word", "n_words")
        return pd.Series([[dict(zip(names, m)) for m in sent.value.find(t)] for t in column], dtype=object)

    return find(text.cast("binary"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every stored document.

    ``licence`` is the one that matches best (of equals, the first), null if there is none;
    ``licences`` lists all, sorted and joined by commas.
    """
    found = load(spark, data_dir, "documents").select("doc_id", licences_in(F.col("text"), spark).alias("found"))
    best = F.array_max(F.transform("found", lambda m: F.struct(m["dice"], -m["first_word"], m["licence"].alias("licence"))))
    return found.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"),
                        F.size("found").cast("bigint").alias("n_passages"),
                        F.array_join(F.array_sort(F.array_distinct("found.licence")), ",").alias("licences"))
