"""Prepare stored documents for training: five stages, each over all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import stored
from shoplens.llm.decontamination import without_benchmark
from shoplens.llm.language import in_known_language
from shoplens.llm.mixing import mixed_documents
from shoplens.llm.sharding import sharded_documents
from shoplens.llm.simhash import without_near_duplicates
from shoplens.sources.tables import load


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the languages that the corpus is labelled with."""
    return in_known_language(docs, labelled=docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, load(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return sharded_documents(docs)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; the result of each is written before the next one starts."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
