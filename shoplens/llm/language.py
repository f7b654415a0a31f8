"""Predict the language of a text: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import load

#: Hash buckets of the n-grams, as a power of two.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
ORDERS = (1, 2, 3)
#: About so many documents of each language are learned from.
SAMPLE = 5_000
#: So many languages are learned at most: those with the most documents.
MAX_LANGUAGES = 500
#: Characters scored at once, times languages.
SCORED_AT_ONCE = 1 << 20
#: A text is in no learned language if chance explains it better than each of them by these log odds (a million to one).
FOREIGN = float(np.log(1e6))
UNKNOWN = "und"
MULTIPLIER = np.uint32(2_654_435_761)
#: What stands for each ASCII character: itself in lower case if it is a letter, else a space.
PLAIN = np.array([ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)], np.uint32)


def grams(text: str) -> np.ndarray:
    """Hash buckets of all n-grams of a text in lower case, with other ASCII characters than letters as spaces."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(chars < 128, PLAIN[np.minimum(chars, 127)], chars)
    out, mixed = [], np.zeros(len(chars), np.uint32)
    for n in range(max(ORDERS)):
        mixed = (mixed[:len(chars) - n] + chars[n:] + np.uint32(n + 1)) * MULTIPLIER
        mixed ^= mixed >> np.uint32(15)
        if n + 1 in ORDERS:
            out.append((mixed * MULTIPLIER) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out)


def triples(text: str) -> np.ndarray:
    """Hash buckets of the three-character pieces of a text, one for each of its characters in lower case."""
    found = grams(text)
    return found[-(len(found) // 3 - 1):]


class Languages:
    """Log probabilities of the buckets in each language."""

    def __init__(self, names: list[str], counts: np.ndarray):
        """``counts``: one row per language and one column per bucket."""
        self.names = np.array([*names, UNKNOWN], object)
        smoothed = counts + 0.5
        self.weights = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy()

    def likelihoods(self, texts: Sequence[str], pieces: Callable[[str], np.ndarray] = grams) -> np.ndarray:
        """Log likelihood of each text (rows) in each language (columns).

        Texts are scored in batches: their pieces pick rows of the weights, which are summed up text by text. A long
        text is spread over several batches, so memory doesn't depend on its length or the number of languages.
        """
        total = np.zeros((len(texts), self.weights.shape[1]))
        step = max(1_000, SCORED_AT_ONCE // self.weights.shape[1])
        found, owners, waiting = [], [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text), step):
                found.append(pieces(text[at:at + step]))
                owners.append(i)
                waiting += min(step, len(text) - at)
                if waiting >= step:
                    self._add(total, owners, found)
                    found, owners, waiting = [], [], 0
        if found:
            self._add(total, owners, found)
        return total

    def _add(self, total: np.ndarray, owners: list[int], found: list[np.ndarray]) -> None:
        starts = np.cumsum([0, *map(len, found[:-1])])
        np.add.at(total, owners, np.add.reduceat(self.weights[np.concatenate(found)], starts))

    def scores(self, text: str) -> np.ndarray:
        """Log likelihood of a text in each language."""
        return self.likelihoods([text])[0]

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """``lang`` and ``score`` of each text; a text that is None is of no known language."""
        best, score = np.full(len(texts), len(self.names) - 1), np.zeros(len(texts))
        given = np.flatnonzero(texts.notna())
        if len(self.names) > 1 and len(given):
            likely = self.likelihoods(texts.iloc[given].tolist())
            best[given] = likely.argmax(axis=1)
            score[given] = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        return pd.DataFrame({"lang": self.names[best], "score": score})

    def know(self, texts: pd.Series) -> pd.Series:
        """Whether each text is in a learned language; a text that is None is not.

        By chance, all three-character pieces are equally likely. A text in another language has mostly pieces that are rarer than that
        in every learned one. A few unusual words are no evidence, so short texts stay unless they are all foreign.
        """
        known = np.zeros(len(texts), bool)
        given = np.flatnonzero(texts.notna())
        if len(self.names) > 1 and len(given):
            chosen = texts.iloc[given].tolist()
            # The weights of all three orders add up to one, so those of one order are about a third of it.
            by_chance = -np.log(3.0 * BUCKETS) * np.array([len(text.lower()) for text in chosen])
            known[given] = self.likelihoods(chosen, triples).max(axis=1) > by_chance - FOREIGN
        return pd.Series(known)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bucket counts of each language over one partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            counts[lang] += np.bincount(grams(text), minlength=BUCKETS)
    for lang, n in counts.items():
        at = np.flatnonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})


def learn(labelled: DataFrame, sample: int = SAMPLE) -> Languages:
    """Learn from ``doc_id, text, lang``; rows without text or language are passed over.

    Of a language with more than ``sample`` documents, about that many are used, chosen by a hash of
    their ids; all languages count as equally likely. Of more than ``MAX_LANGUAGES`` labels, those with the
    most documents are learned.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not sizes:
        return Languages([], np.zeros((0, BUCKETS)))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], float(min(1, sample / r["count"])))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    counts = (labelled.where(chosen).select("lang", "text").mapInPandas(_counted, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang")
              .agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n")).orderBy("lang").toPandas())
    table = np.zeros((len(counts), BUCKETS))
    for row, at, n in zip(table, counts["bucket"], counts["n"]):
        row[np.asarray(at)] = n
    return Languages(counts["lang"].tolist(), table)


def predicted(text: Column, languages: Languages, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column, read whole.

    A text that is null or has no letter is ``und`` with score 0.
    """
    model = spark.sparkContext.broadcast(languages)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.value.predict(texts)

    return predict(F.when(text.rlike(r"\p{L}"), text))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def in_known_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text is in a language learned from ``labelled``, unchanged.

    Rows go if their text is null, has no letter, or is in none of these languages. A text that several
    languages share stays, and so does one in a foreign language with the same letters while there are few
    labelled texts (about a thousand) to tell it from rare words.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(labelled))

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return model.value.know(texts)

    return docs.where(known(F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned from three quarters of them."""
    docs = load(spark, data_dir, "documents")
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    languages = learn(docs.where(~out))
    return (docs.select("doc_id", out.alias("held_out"), predicted(F.col("text"), languages, spark).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
