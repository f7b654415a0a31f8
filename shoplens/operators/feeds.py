"""Health of the raw topics: redeliveries, rejects and late records per arrival day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timefmt import instant_date
from shoplens.operators.ingest import MSG_KEY, classified, rejects


def topic_health(topics: dict[str, DataFrame]) -> DataFrame:
    """Per topic and UTC arrival day: records, distinct records, redeliveries, rejects, late records.

    ``topics`` maps a topic kind (``launch``, ``action``, ``order``) to its records.
    """
    parts = []
    for kind, msgs in topics.items():
        rows = classified(msgs, kind).withColumn("arrival_date", instant_date(F.col("arrived_at")))
        per_record = rows.groupBy("arrival_date", *MSG_KEY).agg(
            F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason"),
            F.first("event_date").alias("event_date"))
        parts.append(per_record.groupBy("arrival_date").agg(
            F.sum("copies").cast("bigint").alias("records"),
            F.count(F.lit(1)).alias("distinct_records"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
            F.count(F.when(F.col("reason").isNull() & (F.col("event_date") < F.col("arrival_date")), 1)).alias("late"),
        ).select(F.lit(kind).alias("topic"), "arrival_date", "records", "distinct_records",
                 (F.col("records") - F.col("distinct_records")).alias("redelivered"), "rejected", "late"))
    return reduce(DataFrame.unionByName, parts)


def all_rejects(topics: dict[str, DataFrame]) -> DataFrame:
    """Rejected records of every topic, each distinct record once."""
    return reduce(DataFrame.unionByName, [rejects(msgs, kind) for kind, msgs in topics.items()])
