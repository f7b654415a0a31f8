"""Account rings: accounts connected through devices on which they claimed coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.alerts import COUPON
from shoplens.operators.components import connected_components


def claim_edges(actions: DataFrame) -> DataFrame:
    """Distinct ``(uid, mid)`` pairs of coupon claims by known accounts."""
    return (actions.where((F.col("evid") == COUPON) & F.col("uid").isNotNull() & F.col("mid").isNotNull())
            .select("uid", "mid").distinct())


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``uid, label``: the smallest account id (as text) of each account's component.

    The edges are kept in ``work_dir/edges``, steps of the search beside them.
    """
    edges_path = f"{work_dir}/edges"
    edges.write.mode("overwrite").parquet(edges_path)
    # Marked accounts sort before marked devices, so the smallest node is an account.
    marked = edges.sparkSession.read.parquet(edges_path).select(
        F.concat(F.lit("a"), "uid").alias("a"), F.concat(F.lit("d"), "mid").alias("b"))
    found = connected_components(marked, f"{work_dir}/graph").where(F.col("node").startswith("a"))
    return found.select(F.substr("node", F.lit(2)).alias("uid"), F.substr("component", F.lit(2)).alias("label"))


def rings(edges: DataFrame, labels: DataFrame, min_size: int = 2) -> DataFrame:
    """``uid, ring_id, ring_size, ring_devices`` for accounts in rings of ``min_size`` or more."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ring_size"))
    devices = (edges.join(labels, "uid").select("label", "mid").distinct()
               .groupBy("label").agg(F.count(F.lit(1)).alias("ring_devices")))
    return (labels.join(sizes, "label").join(devices, "label")
            .where(F.col("ring_size") >= min_size)
            .select("uid", F.col("label").alias("ring_id"), F.col("ring_size").cast("bigint"),
                    F.col("ring_devices").cast("bigint")))
