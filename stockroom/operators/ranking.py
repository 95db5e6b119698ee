"""Best sellers: ranking products by units with a deterministic tie-break.

A rank over the whole table is usually written as ``row_number()`` over a
window without partitions, which moves every row into one task.  Here the
rows are range-partitioned and sorted by Spark's distributed sort, each row
gets its position within its partition, and a table with one row per
partition supplies the offsets.  No step holds more than one partition of
rows, and only one number per partition is combined in a single place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import cut_lineage

def best_seller_order() -> list[Column]:
    """Sort order of best sellers: units, then revenue, then id for full determinism."""
    return [F.desc("total_quantity"), F.desc("estimated_revenue"), F.asc("product_id")]


_POS_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_rows(df: DataFrame, order: Sequence[Column], rank_column: str = "rank") -> DataFrame:
    """Add consecutive 1-based ranks in the given total order.

    The order must be total (end with a unique key) for ranks to be
    reproducible.  The sorted rows are written once to the shared checkpoint
    folder so that counting and numbering see identical partitions.
    """
    tagged = cut_lineage(df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_tag"), _POS_BITS)
    pos = F.col("_row_tag").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    # The broadcast join streams the sorted partitions in order, so the rows
    # already come in rank order without a second sort.
    return ranked.select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_offset") + pos + 1).cast("long").alias(rank_column)
    )


def best_sellers(products: DataFrame) -> DataFrame:
    """Product rows with their best-seller rank, in rank order."""
    return rank_rows(products, best_seller_order())


def top_products(products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best sellers: rank, id, title, units and revenue.

    Planned as a top-k (each task keeps its best ``k``), never a full sort.
    """
    top = products.orderBy(*best_seller_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*best_seller_order())).cast("long"))
    return ranked.select("rank", "product_id", "title", "total_quantity", "estimated_revenue").orderBy("rank")
