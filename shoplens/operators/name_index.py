"""An inverted index of product names, to find names that contain some text without reading them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of the longest pieces. Shorter ones are kept too, for terms with fewer letters.
PIECE = 3


def _pieces(text: Column, size: int) -> Column:
    """All pieces of ``size`` letters, at each place of the text."""
    starts = F.filter(F.sequence(F.lit(1), F.length(text)), lambda i: i + size - 1 <= F.length(text))
    return F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))


def name_pieces(products: DataFrame) -> DataFrame:
    """``piece, sku_id, name``: each product (``id``, ``sku_name``) under every piece of its name in lower case.

    Sorted by piece, so that a search reads only the parts of the stored index that hold its pieces.
    """
    name = F.lower("sku_name")
    pieces = F.array_distinct(F.concat(*[_pieces(name, size) for size in range(1, PIECE + 1)]))
    return (products.where(F.length("sku_name") > 0)
            .select(F.explode(pieces).alias("piece"), F.col("id").cast("string").alias("sku_id"), name.alias("name"))
            .repartitionByRange("piece", "sku_id").sortWithinPartitions("piece", "sku_id"))


def named_like(index: DataFrame, terms: list[str]) -> DataFrame:
    """``sku_id`` of the products whose name contains every one of ``terms`` (at least one), ignoring case.

    Products must stand under all pieces of all terms; the names of these few are then compared.
    """
    lowered = [r[0] for r in index.sparkSession.range(1).select(F.explode(F.array(*[F.lower(F.lit(t)) for t in terms]))).collect()]
    pieces = {term[i:i + PIECE] for term in lowered for i in range(max(1, len(term) - PIECE + 1))}
    found = (index.where(F.col("piece").isin(list(pieces))).groupBy("sku_id")
             .agg(F.count_distinct("piece").alias("pieces"), F.first("name").alias("name")).where(F.col("pieces") == len(pieces)))
    for term in lowered:
        found = found.where(F.col("name").contains(term))
    return found.select("sku_id")
