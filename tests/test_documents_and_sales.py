import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators import documents
from tests.helpers import rows


def test_latest_write_replaces_whole_document(spark):
    # Made-up write requests.
    writes = spark.createDataFrame([
        (1, "books", "1003", "40", "First"), (2, "books", None, "1", "skipped"),
        (3, "books", "1003", None, "Second"), (4, "books", " 1003", "7", "Other id"),
    ], "write_seq long, index_name string, doc_id string, id string, name string")
    docs = documents.apply_writes(writes)
    assert rows(docs, "doc_id", "id", "name", "write_seq") == [(" 1003", "7", "Other id", 4), ("1003", None, "Second", 3)]
    again = documents.apply_writes(writes.unionByName(writes))
    assert rows(again, "doc_id", "id", "name") == rows(docs, "doc_id", "id", "name")


def test_hit_count_and_top_hits(spark):
    writes = spark.createDataFrame([(i, "books", f"d{i:02d}", "x" if i < 12 else "X", "n") for i in range(14)],
                                   "write_seq long, index_name string, doc_id string, id string, name string")
    hits = documents.term_filter(documents.apply_writes(writes), "books", "id", "x")
    assert documents.hit_count(hits).first().total == 12
    assert documents.top_hits(hits).count() == 10
    fields = documents.hit_fields(documents.top_hits(hits, 2))
    assert rows(fields, "doc_id", "field", "value") == [
        ("d00", "id", "x"), ("d00", "name", "n"), ("d01", "id", "x"), ("d01", "name", "n")]


def _detail(spark, names, ages=None):
    ages = ages or [30] * len(names)
    return spark.createDataFrame(
        [(f"{i:03d}", "1", "1", "1", "F" if i % 2 else "M", a, 1, Decimal("1.00"), n, "1", 1, "1", "2024-01-02")
         for i, (n, a) in enumerate(zip(names, ages))],
        "order_detail_id string, order_id string, user_id string, sku_id string, user_gender string, user_age int, "
        "user_level int, sku_price decimal(18,2), sku_name string, sku_tm_id string, sku_num bigint, "
        "province_id string, dt string")


def _cube_input(spark, lines):
    return spark.createDataFrame(lines, "dt string, province_id string, sku_tm_id string, user_gender string, user_age int, "
                                 "order_id string, user_id string, sku_num bigint, sku_price decimal(18,2)")


def test_writes_in_batches_equal_one_batch(spark, data_root, scratch):
    from pyspark.sql import functions as F

    writes = spark.read.parquet(f"{data_root}/odd/doc_writes.parquet")
    cut = writes.agg(F.percentile_approx("write_seq", 0.5)).first()[0]
    documents.store_writes(writes.where(F.col("write_seq") > cut), f"{scratch}/a")
    documents.store_writes(writes.where(F.col("write_seq") <= cut), f"{scratch}/a")
    documents.store_writes(writes.where(F.col("write_seq") > cut), f"{scratch}/a")
    once = documents.apply_writes(writes)
    cols = ["index_name", "doc_id", "id", "name", "write_seq"]
    assert rows(documents.read_collection(spark, f"{scratch}/a"), *cols) == rows(once, *cols)


def test_fields_keep_null_values(spark):
    writes = spark.createDataFrame([(1, "books", "d1", None, "Same"), (2, "books", "d2", "7", "Same")],
                                   "write_seq long, index_name string, doc_id string, id string, name string")
    hits = documents.term_filter(documents.apply_writes(writes), "books", "name", "Same")
    assert rows(documents.hit_fields(hits), "doc_id", "field", "value") == [
        ("d1", "id", None), ("d1", "name", "Same"), ("d2", "id", "7"), ("d2", "name", "Same")]
    assert documents.term_filter(documents.apply_writes(writes), "books", "id", None).count() == 0
