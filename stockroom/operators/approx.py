"""Approximate rollups for very large sales tables.

Distinct products per category use HyperLogLog sketches: each task keeps one
fixed-size sketch per category, so memory and shuffle do not grow with the
number of products.  Sales are reduced to distinct products before they meet
the catalog, so a popular product never burdens the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.metrics import catalog_category_column, filled_count


def approx_products_per_category(merged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per catalog category; the categories are exact."""
    cat = catalog_category_column(merged.columns)
    return merged.groupBy(F.col(cat).alias("category")).agg(
        F.approx_count_distinct("product_id", rsd).alias("n_products")
    )


def approx_products_per_category_of_sales(sales: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The same estimate from raw sales and the conformed catalog.

    Only the distinct products sold meet a narrow lookup (key and category), and every
    task keeps one fixed-size sketch per category; no other column is read.
    """
    lookup = catalog.select("product_id", "category")
    return (
        sales.select("product_id")
        .distinct()
        .join(lookup, "product_id", "left")
        .groupBy("category")
        .agg(F.approx_count_distinct("product_id", rsd).alias("n_products"))
    )


def approx_best_sellers(sales: DataFrame, k: int = 5, eps: float = 0.001) -> DataFrame:
    """The ``k`` products with the most units, returns subtracted.

    Totals must lie within ``eps`` of all net units. No summary of bounded size can promise that
    when returns cancel most sales, so the units are totalled exactly, whatever ``eps`` allows: each
    task sends one row per product, aggregates spill to disk, and only ``k`` rows are sorted out.
    """
    if eps < 0:
        raise ValueError("eps must not be negative")
    rows = sales.select(F.col("product_id").cast("long").alias("product_id"), filled_count(sales, "quantity").alias("quantity"))
    totals = rows.groupBy("product_id").agg(F.sum("quantity").alias("est_quantity"))
    return totals.orderBy(F.desc("est_quantity"), F.asc("product_id")).limit(k)


def daily_category_sketches(sales: DataFrame, catalog: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per valid sale day and catalog category: a HyperLogLog sketch of the products sold.

    Sketches are small binary values that merge: keeping one row per day and
    category lets any date range be estimated by merging its days' sketches,
    without reading the sales again.  Invalid dates form the null day.
    """
    from stockroom.functions.dates import sale_day

    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType)
    lookup = catalog.select("product_id", "category")
    return (
        sales.select("product_id", day.alias("sale_day"))
        .distinct()
        .join(lookup, "product_id", "left")
        .groupBy("sale_day", "category")
        .agg(F.hll_sketch_agg("product_id", lg_config_k).alias("sketch"))
        .withColumn("n_products", F.hll_sketch_estimate("sketch"))
        .select("sale_day", "category", "n_products", "sketch")
    )


def products_over_days(sketches: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Estimated distinct products per category over a range of days, from daily sketches."""
    rows = sketches
    if first_day is not None:
        rows = rows.where(F.col("sale_day") >= F.to_date(F.lit(first_day)))
    if last_day is not None:
        rows = rows.where(F.col("sale_day") <= F.to_date(F.lit(last_day)))
    return rows.groupBy("category").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_products"))
