"""Deal documents into shards of equal bytes, words and rows, with equal texts together.

Vector bin packing: each group of equal texts is a vector of bytes, words and rows, and goes to the
shard whose remaining room points most in the same direction (the largest dot product).
Placing groups one by one doesn't scale, so only groups that matter by themselves are placed
singly; the many small ones are bundled by hash. That leaves some thousand
items whatever the input's size. A group too large for one shard is cut into pieces.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.common import running_sum, stored
from shoplens.llm.mixing import word_count
from shoplens.sources.tables import load

SHARDS = 16
#: Bundles of small groups for each shard.
BUNDLES = 256
#: Pieces of a group that exceeds a shard.
PIECES = 64
LOADS = ["size", "words", "rows"]


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given one row of loads per item.

    Loads are taken as shares of their totals. The largest items are placed first, each in the shard
    with the largest dot product of load and remaining room. Then single items move from the shard
    with the most of the first load to the one with the least, while that brings the two closer.
    """
    share = loads / np.maximum(loads.sum(axis=0), 1)
    room = np.full((shards, loads.shape[1]), 1 / shards)
    shard = np.zeros(len(loads), np.int32)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        shard[i] = np.argmax(room @ share[i])
        room[shard[i]] -= share[i]
    for _ in range(len(loads)):
        full, empty = np.argmin(room[:, 0]), np.argmax(room[:, 0])
        gap = room[empty, 0] - room[full, 0]
        mine = np.flatnonzero((shard == full) & (share[:, 0] < gap) & (share[:, 0] > 0))
        if gap < 1e-4 / shards or not len(mine):
            break
        i = mine[np.argmin(np.abs(share[mine, 0] - gap / 2))]
        shard[i] = empty
        room[full] += share[i]
        room[empty] -= share[i]
    return shard


def shard_documents(docs: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id``, ``text``).

    Shards are numbered from 0 and nearly equal in ``size``, the UTF-8 bytes of the text plus 1, and
    as far as that allows in words and rows. Equal texts share a shard unless they exceed one.
    ``slot`` numbers the rows of a shard from 0 without gaps, in an order made from hashes of their
    ids. A null text has size 1 and no checksum, and null texts form one group.
    """
    text = F.col("text")
    measured = stored(docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), word_count(text).alias("words"),
        F.xxhash64(text, F.length(text)).alias("group"), F.xxhash64("doc_id").alias("key")), "shards")
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")]
    groups = stored(measured.groupBy("group").agg(*sums), "shards")
    total = groups.agg(*[F.sum(c).alias(c) for c in LOADS]).first()

    def above(part: int) -> Column:
        """Whether any load of a group is above one part in ``part`` of the total."""
        return F.greatest(*[F.col(c) * F.lit(float(part)) / F.lit(float(total[c] or 1)) for c in LOADS]) > 1

    # At most three loads times that many groups can be so large, whatever the input's size.
    large = stored(groups.where(above(shards * bundles)).select("group", above(shards).alias("split")), "shards")
    kind = F.when(F.col("split").isNull(), 0).when(F.col("split"), F.pmod("key", F.lit(PIECES)) + 2).otherwise(1)
    named = (measured.join(F.broadcast(large), "group", "left").withColumn("kind", kind.cast("int"))
             .withColumn("item", F.when(F.col("kind") == 0, F.pmod("group", F.lit(shards * bundles))).otherwise(F.col("group"))))
    items = named.groupBy("kind", "item").agg(*sums).orderBy("kind", "item").toPandas()
    items["shard"] = place(items[LOADS].to_numpy(float), shards)
    items["shard_rows"] = items.groupby("shard")["rows"].transform("sum")
    placed = docs.sparkSession.createDataFrame(items[["kind", "item", "shard", "shard_rows"]],
                                               "kind int, item bigint, shard int, shard_rows bigint")
    return running_sum(named.join(F.broadcast(placed), ["kind", "item"]), "shard", F.col("shard_rows"), F.lit(1),
                       ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))


def sharded_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the ``shard`` of each row, ready to be written with ``partitionBy("shard")``."""
    dealt = shard_documents(docs, **options).groupBy("doc_id", "text_crc32").agg(F.min("shard").alias("shard"))
    dealt = dealt.select(F.col("doc_id").alias("id"), F.col("text_crc32").alias("crc"), "shard")
    crc = F.crc32(F.col("row.text").cast("binary"))
    return (docs.select(F.struct("*").alias("row"))
            .join(dealt, F.col("row.doc_id").eqNullSafe(F.col("id")) & crc.eqNullSafe(F.col("crc")))
            .select("row.*", "shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every stored document, with shards equal in bytes."""
    return shard_documents(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
