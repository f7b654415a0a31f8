"""Document collection queries: apply writes, then exact term search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import documents
from shoplens.session import run_folder
from shoplens.sources import tables

# A saved search of the book shelf by title.
DEFAULT_INDEX = "shelf_books"
DEFAULT_FIELD = "name"
DEFAULT_VALUE = "Quiet Harbour"


def doc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all write requests to a stored collection keyed by ``(index_name, doc_id)``."""
    path = run_folder(spark, "documents")
    documents.store_writes(tables.load(spark, data_dir, "doc_writes"), path)
    return documents.read_collection(spark, path)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.apply_writes(tables.load(spark, data_dir, "doc_writes"))


def doc_term_filter(spark: SparkSession, data_dir: str, index_name: str = DEFAULT_INDEX,
                    field: str = DEFAULT_FIELD, value: str = DEFAULT_VALUE) -> DataFrame:
    """Documents of a collection whose field equals a value exactly."""
    return documents.term_filter(_docs(spark, data_dir), index_name, field, value)


def doc_hit_count(spark: SparkSession, data_dir: str, index_name: str = DEFAULT_INDEX,
                  field: str = DEFAULT_FIELD, value: str = DEFAULT_VALUE) -> DataFrame:
    """Number of documents matching the term."""
    return documents.hit_count(doc_term_filter(spark, data_dir, index_name, field, value))


def doc_top_hits(spark: SparkSession, data_dir: str, index_name: str = DEFAULT_INDEX,
                 field: str = DEFAULT_FIELD, value: str = DEFAULT_VALUE, size: int = 10) -> DataFrame:
    """The first hits of the term, at most ``size``."""
    return documents.top_hits(doc_term_filter(spark, data_dir, index_name, field, value), size)


def doc_fields(spark: SparkSession, data_dir: str, index_name: str = DEFAULT_INDEX,
               field: str = DEFAULT_FIELD, value: str = DEFAULT_VALUE, size: int = 10) -> DataFrame:
    """Each top hit as field/value pairs."""
    return documents.hit_fields(doc_top_hits(spark, data_dir, index_name, field, value, size))
