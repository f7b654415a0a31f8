"""Connected components of a graph given as a table of edges.

Alternates two steps until the edges stop changing. The *large star* step links each
node's larger neighbours to its smallest neighbour; the *small star* step does so for its
smaller ones. The graph ends as one star per component, centred on the smallest node,
after a number of steps that grows with the logarithm of the graph's size, however long its
chains are. Every step is written to a folder, so lineage never grows and a lost
executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``node, component`` for every node of ``edges``, whose first two columns are the ends.

    ``component`` is the smallest node of the component. Edges with a null end are left
    out, an edge from a node to itself makes that node known, and repeated edges count once.
    """
    spark = edges.sparkSession
    both = edges.toDF("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes_path = f"{work_dir}/edges"
    both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(nodes_path)
    given = spark.read.parquet(nodes_path)
    stars, before, step = given.where("a > b"), None, 0
    while True:
        path = f"{work_dir}/step-{step}"
        _small_star(_large_star(stars)).write.parquet(path)
        stars = spark.read.parquet(path)
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before, step = state, step + 1
    centres = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (centres.join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    seen = edges.union(edges.select("b", "a").toDF("a", "b"))
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return seen.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
