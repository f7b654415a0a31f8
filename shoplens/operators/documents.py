"""A document collection kept by write requests, with exact term search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.revenue import latest_per_key
from shoplens.sources import versions

DOC_KEY = ["index_name", "doc_id"]
DOC_FIELDS = ["id", "name"]


def apply_writes(writes: DataFrame) -> DataFrame:
    """Documents after applying write requests.

    Requests without ``doc_id`` are skipped. Per ``(index_name, doc_id)`` the request
    with the highest ``write_seq`` replaces the whole document, nulls included.
    """
    return latest_per_key(writes.where(F.col("doc_id").isNotNull()), DOC_KEY, ["write_seq"],
                          DOC_KEY + DOC_FIELDS + ["write_seq"])


def store_writes(writes: DataFrame, path: str) -> None:
    """Apply a batch of write requests to the stored collection at ``path``.

    The batch is appended, so its cost doesn't grow with the collection; a request older than the
    stored document loses when the collection is read. Applying the same requests again, or
    in several batches, gives the same documents.
    """
    versions.append(apply_writes(writes).withColumn("removed", F.lit(False)), path)


def read_collection(spark: SparkSession, path: str) -> DataFrame:
    """The stored collection: ``index_name, doc_id, id, name, write_seq``."""
    schema = "index_name string, doc_id string, id string, name string, write_seq bigint, removed boolean"
    return versions.current(spark, path, schema, DOC_KEY, ["write_seq"]).select(*DOC_KEY, *DOC_FIELDS, "write_seq")


def term_filter(docs: DataFrame, index_name: str, field: str, value: str) -> DataFrame:
    """Documents of one collection whose ``field`` equals ``value`` exactly."""
    if field not in DOC_FIELDS:
        raise ValueError(f"unknown document field {field!r}; expected one of {DOC_FIELDS}")
    return (docs.where((F.col("index_name") == F.lit(index_name)) & (F.col(field) == F.lit(value)))
            .select("doc_id", "id", "name"))


def hit_count(hits: DataFrame) -> DataFrame:
    """Total number of matches, as one row."""
    return hits.agg(F.count(F.lit(1)).alias("total"))


def top_hits(hits: DataFrame, size: int = 10) -> DataFrame:
    """The first ``size`` hits in ``doc_id`` order."""
    return hits.orderBy("doc_id").limit(size)


def hit_fields(hits: DataFrame) -> DataFrame:
    """Each hit as ``(doc_id, field, value)`` pairs, one per document field."""
    return hits.unpivot("doc_id", DOC_FIELDS, "field", "value")
