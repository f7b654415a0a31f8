"""Grade the toxicity of texts by ordinal regression with a cumulative link.

A text gets one score, a weighted sum of its features; ordered thresholds on that score separate
the grades of severity, so all grades share the weights. Features are hashed words and word
beginnings, which also cover inflected forms. Only features that the labelled texts of the higher
grades have clearly more or less often than the others are used.
"""

from __future__ import annotations

from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import words_of
from shoplens.sources.tables import load

FEATURE_BITS = 20
#: Lengths in bytes of the word beginnings.
BEGINNINGS = (4, 5, 6, 7)
#: About so many labelled texts of each grade are learned from.
SAMPLE = 8_000
#: Standard errors by which a feature's frequency must differ between two sides of a threshold.
MIN_DIFFERENCE = 5.0
STEPS, RIDGE = 400, 1e-4


def features(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the words and word beginnings of a text."""
    words = set(words_of(text))
    parts = {w[:n] for n in BEGINNINGS for w in words if len(w) > n}
    mask = (1 << FEATURE_BITS) - 1
    return np.unique(np.fromiter(chain((crc32(w) & mask for w in words), (crc32(b"^" + p) & mask for p in parts)), np.int32))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class Severity:
    """Shared weights and ordered thresholds; grades are 0 to the number of thresholds.

    ``counts`` says how many texts each example stands for, one by default.
    """

    def __init__(self, examples: list[np.ndarray], grades: np.ndarray, counts: np.ndarray | None = None):
        grades = np.asarray(grades, int)
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.thresholds = np.zeros(0)
        if not len(grades) or not grades.max():
            return
        self._fit(examples, grades, np.ones(len(grades)) if counts is None else np.asarray(counts, float))

    def _fit(self, examples: list[np.ndarray], grades: np.ndarray, counts: np.ndarray) -> None:
        levels = np.arange(1, grades.max() + 1)
        texts = np.zeros((len(levels) + 1, 1 << FEATURE_BITS), np.int32)  # of each grade, with each feature
        for example, grade in zip(examples, grades):
            texts[grade, example] += 1
        chosen = np.zeros(1 << FEATURE_BITS, bool)
        for level in levels:
            n, m = max(np.sum(grades >= level), 1), max(np.sum(grades < level), 1)
            a, b = texts[level:].sum(axis=0), texts[:level].sum(axis=0)
            p = (a + b + 1) / (n + m + 2)
            chosen |= np.abs(a / n - b / m) > MIN_DIFFERENCE * np.sqrt(p * (1 - p) * (1 / n + 1 / m))
        used = np.flatnonzero(chosen)
        x = np.zeros((len(examples), len(used)), np.float32)
        for row, example in zip(x, examples):
            row[np.searchsorted(used, example[chosen[example]])] = 1
        # The chance of the grades from each level on, at a score of zero.
        share = np.array([(counts[grades >= level].sum() + 0.5) / (counts.sum() + 1) for level in levels])
        params = np.append(np.zeros(len(used)), np.log((1 - share) / share))
        mean, spread = np.zeros_like(params), np.zeros_like(params)
        parts = counts / counts.sum()
        for step in range(1, STEPS + 1):  # Adam on the penalised likelihood
            slope = self._slope(params, x, grades, parts, len(used))
            mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
            params -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            params[len(used):].sort()
        self.weights[used], self.thresholds = params[:len(used)], params[len(used):]

    @staticmethod
    def _slope(params: np.ndarray, x: np.ndarray, grades: np.ndarray, parts: np.ndarray, n: int) -> np.ndarray:
        """Gradient of the mean negative log likelihood of the grades, with a ridge penalty on the weights.

        ``parts`` are the shares of the examples in that mean.
        """
        score = x @ params[:n].astype(np.float32)
        edges = np.concatenate([[-np.inf], params[n:], [np.inf]])
        below, above = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        chance = np.maximum(above - below, 1e-9)
        by_score = (1 - above - below) * parts
        by_edge = (np.bincount(grades, parts * below * (1 - below) / chance, len(edges))
                   - np.bincount(grades + 1, parts * above * (1 - above) / chance, len(edges)))
        return np.append(by_score.astype(np.float32) @ x + RIDGE * params[:n], by_edge[1:-1])

    def chances(self, text: bytes | None) -> np.ndarray:
        """Chance that a text has grade 1 or more, 2 or more, and so on."""
        return sigmoid(self.weights[features(text)].sum(dtype=np.float64) - self.thresholds)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Severity:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, grade``) grades.

    Grades go from 0 (harmless) upwards. Of a grade with more than ``sample`` labels, about that many
    are used, chosen by a hash of their ids; each stands for as many labels as its grade has for one that is
    used, so the chances refer to the mix of grades among all labels. Null texts and labels without a grade are passed over.
    Without any text above grade 0, every text is harmless.
    """
    labels = labels.where("grade >= 0")
    sizes = labels.groupBy("grade").count().collect()
    if not sizes:
        return Severity([], np.zeros(0, int))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["grade"], float(min(1, sample / r["count"])))])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("grade")] * (1 << 20))
    used = {r["grade"]: r["count"] for r in chosen.groupBy("grade").count().collect()}
    stands_for = {r["grade"]: r["count"] / used[r["grade"]] for r in sizes if r["grade"] in used}

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(features)

    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen.select("doc_id", "grade")), "doc_id")
            .select("doc_id", "grade", hashed(F.col("text").cast("binary")).alias("features"))
            .toArrow().sort_by([("doc_id", "ascending"), ("grade", "ascending")]))
    found = rows["features"].combine_chunks()
    values, ends = found.values.to_numpy(), found.offsets.to_numpy()
    grades = rows["grade"].to_numpy()
    return Severity([values[i:j] for i, j in zip(ends, ends[1:])], grades, np.array([stands_for[g] for g in grades.tolist()]))


def graded(text: Column, model: Severity, spark: SparkSession) -> Column:
    """A struct for each whole text: ``severity``, the expected grade, and ``toxic``, the chance of grade 1 or more.

    A null or empty text is judged as one without features.
    """
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, toxic double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        chances = [sent.value.chances(t) for t in texts]
        return pd.DataFrame({"severity": [float(c.sum()) for c in chances], "toxic": [float(c[0]) if len(c) else 0.0 for c in chances]})

    return grade(text.cast("binary"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every stored document, and whether it is more likely toxic than not.

    The labels know two grades, harmless and toxic.
    """
    docs, labels = load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    model = learn(docs, labels.select("doc_id", F.col("toxic").alias("grade")))
    return (docs.select("doc_id", graded(F.col("text"), model, spark).alias("found"))
            .select("doc_id", "found.severity", (F.col("found.toxic") >= 0.5).alias("toxic")))
