"""Count the tokens of a text under a unigram vocabulary, without building the tokens.

The best split of a word into pieces is the one with the largest sum of piece scores. An
Aho-Corasick automaton lists every piece that occurs in the word, and one pass over these keeps, for
each place, the best score so far and its number of pieces. Pieces never span words,
so each distinct word is worked out once per task and then looked up.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shoplens.sources.tables import load

#: What a word starts with in the vocabulary.
WORD_START = "▁"
#: An unknown character scores so much below the lowest piece.
UNKNOWN_PENALTY = 10.0
#: Words remembered by a task; longer words than this are not remembered.
REMEMBERED, REMEMBERED_CHARS = 500_000, 40
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Text pieces and scores of a vocabulary file of the sentencepiece library.

    A unigram file has log probabilities. A file of merges has ranks instead; by Zipf's
    law, the piece of rank r then gets the log probability of 1 / r, scaled to add up to 1.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    text = [i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in text]
    if all(s == int(s) for s in scores):
        total = math.log(sum(1 / r for r in range(1, len(text) + 1)))
        scores = [-math.log(r) - total for r in range(1, len(text) + 1)]
    return [(model.id_to_piece(i), s) for i, s in zip(text, scores)]


class PieceCounts(dict):
    """Number of pieces of each word, worked out when it is first asked for."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        n = self.count(WORD_START + word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Pieces in the best split of ``text``.

        Of splits that score the same up to some place, the one whose last piece is longest is kept.
        A character that is in no piece by itself may be split off at a penalty; it counts as one
        piece for each of its UTF-8 bytes.
        """
        n = len(text)
        best, pieces = [0.0] + [-math.inf] * n, [0] * (n + 1)
        done = 0  # places up to here are final but for the unknown character

        def close(end: int, single: bool) -> None:
            """Let the character before ``end`` be unknown if it is no piece."""
            if not single and best[end - 1] + self.unknown > best[end]:
                best[end] = best[end - 1] + self.unknown
                pieces[end] = pieces[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))

        single = False
        for last, (size, score) in self.pieces.iter(text):  # at each place, the longest piece comes first
            end = last + 1
            while done < last:
                done += 1
                close(done, single)
                single = False
            score += best[end - size]
            if score > best[end]:
                best[end], pieces[end] = score, pieces[end - size] + 1
            single = single or size == 1
        while done < n:
            done += 1
            close(done, single)
            single = False
        return pieces[n]

    def tokens(self, text: str | None) -> int:
        """Tokens of a text, whose words are what white space separates; a null text has none."""
        return sum(map(self.__getitem__, text.split())) if text else 0


def token_count(text: Column, vocabulary: list[tuple[str, float]], spark: SparkSession) -> Column:
    """Number of tokens of each whole text; null, empty and blank texts have none."""
    sent = spark.sparkContext.broadcast(vocabulary)
    counts: list[PieceCounts] = []

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        if not counts:
            counts.append(PieceCounts(sent.value))
        return texts.map(counts[0].tokens).astype("int64")

    return count(text)


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """``doc_id, n_tokens`` of every stored document.

    ``vocabulary_dir`` holds the vocabulary file; by default, ``TOKENIZER_DIR`` names it.
    """
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return load(spark, data_dir, "documents").select(
        "doc_id", token_count(F.col("text"), read_vocabulary(path), spark).alias("n_tokens"))
