"""Business metrics of enriched sales: prices, stock flags and the two rollups.

``merged_sales`` resolves one numeric price per sale, fills counts and flags
sales of products whose stock is below its minimum.  ``category_sales`` sums
line values per catalog category; ``product_sales`` gives units, the
unweighted mean price and the derived revenue, cost, profit, margin and sales
band per product.  The two rollups define revenue differently on purpose:
category totals are sums of ``price * quantity``, product revenue is
``mean(price) * sum(quantity)``.

Money is summed as exact decimals and rounded once, so totals of ordinary
prices do not depend on partitioning or arrival order.  The rollups also come in a pre-aggregated
form (:func:`sales_by_product`) that totals sales per product before any join,
so the large table is shuffled only as partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numeric import amount, exact_price, fill_count, fill_number, line_value, money, money_sum

# Fraction of revenue taken as cost in the profit estimate.
COST_RATIO = 0.6
# Sales bands over a product's total units, as right-closed bins (lo, hi].
BAND_EDGES = (-1, 0, 10, 50, 999999)
BAND_LABELS = ("sin_ventas", "bajas", "medias", "altas")
# Candidate price columns of enriched sales, in order of preference.
PRICE_CANDIDATES = ("price", "price_x", "price_y")


def resolve_price_column(columns: Sequence[str], candidates: Sequence[str] = PRICE_CANDIDATES) -> str:
    """The first existing price column; the choice is per table, not per row."""
    for c in candidates:
        if c in columns:
            return c
    raise KeyError(f"no price column among {list(candidates)}")


def resolve_price(enriched: DataFrame) -> DataFrame:
    """Sale id, product id, the chosen price column's name and its raw value."""
    chosen = resolve_price_column(enriched.columns)
    return enriched.select("sale_id", "product_id", F.lit(chosen).alias("price_source"), F.col(chosen).alias("price"))


def _require(df: DataFrame, *columns: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing required column(s) {missing}")


def _typed(df: DataFrame, name: str):
    return F.col(name), df.schema[name].dataType


def filled_price(df: DataFrame, column: str) -> Column:
    """A price as a finite double, null and junk becoming 0.0."""
    return fill_number(*_typed(df, column))


def filled_count(df: DataFrame, column: str) -> Column:
    """Whole units, truncated toward zero, null and junk becoming 0."""
    return fill_count(*_typed(df, column))


def critical_flag(current_stock: Column, min_stock: Column) -> Column:
    """Strictly below the minimum; never null when both inputs are filled."""
    return current_stock < min_stock


def critical_stock(inventory: DataFrame) -> DataFrame:
    """Stock rows with filled counts and the critical-stock flag."""
    _require(inventory, "product_id", "current_stock", "min_stock")
    filled = inventory.select(
        "product_id",
        filled_count(inventory, "current_stock").alias("current_stock"),
        filled_count(inventory, "min_stock").alias("min_stock"),
    )
    return filled.withColumn("is_critical_stock", critical_flag(F.col("current_stock"), F.col("min_stock")))


def merged_sales(enriched: DataFrame) -> DataFrame:
    """Enriched sales with filled counts, one numeric price and the stock flag.

    ``quantity``, ``current_stock`` and ``min_stock`` are filled in place;
    ``price`` (from the first existing price column) and
    ``is_critical_stock`` are added or replaced.
    """
    _require(enriched, "quantity", "current_stock", "min_stock")
    chosen = resolve_price_column(enriched.columns)
    filled = enriched.withColumns(
        {
            "quantity": filled_count(enriched, "quantity"),
            "current_stock": filled_count(enriched, "current_stock"),
            "min_stock": filled_count(enriched, "min_stock"),
            "price": filled_price(enriched, chosen),
        }
    )
    return filled.withColumn("is_critical_stock", critical_flag(F.col("current_stock"), F.col("min_stock")))


def catalog_category_column(columns: Sequence[str]) -> str:
    """The catalog's category in enriched sales: ``category_y`` when sales had one too."""
    if "category_y" in columns:
        return "category_y"
    if "category" in columns:
        return "category"
    raise KeyError("enriched sales carry no catalog category")


def category_sales(merged: DataFrame) -> DataFrame:
    """Sum of ``price * quantity`` per catalog category; null is a group."""
    cat = catalog_category_column(merged.columns)
    return merged.groupBy(F.col(cat).alias("category")).agg(
        amount(money_sum(line_value(F.col("price"), F.col("quantity")))).alias("total_sales")
    )


def add_profit(df: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Revenue, cost and profit from ``avg_price`` and ``total_quantity``, in that order."""
    revenue = F.col("avg_price") * F.col("total_quantity")
    return (
        df.withColumn("estimated_revenue", revenue)
        .withColumn("estimated_cost", F.col("estimated_revenue") * F.lit(float(cost_ratio)))
        .withColumn("estimated_profit", F.col("estimated_revenue") - F.col("estimated_cost"))
    )


def margin(profit: Column, revenue: Column) -> Column:
    """Profit over revenue when revenue is positive, else 0.0."""
    return F.when(revenue > 0, profit / revenue).otherwise(F.lit(0.0))


def add_margin(df: DataFrame) -> DataFrame:
    """Add ``profit_margin`` from estimated profit and revenue."""
    return df.withColumn("profit_margin", margin(F.col("estimated_profit"), F.col("estimated_revenue")))


def sales_band(total: Column, edges: Sequence[int] = BAND_EDGES, labels: Sequence[str] = BAND_LABELS) -> Column:
    """The band of a total by right-closed bins; null outside every bin."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (total > lo) & (total <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def add_band(df: DataFrame) -> DataFrame:
    """Add ``sales_category``, the sales band of ``total_quantity``."""
    return df.withColumn("sales_category", sales_band(F.col("total_quantity")))


PRODUCT_COLUMNS = (
    "product_id",
    "title",
    "category",
    "total_quantity",
    "avg_price",
    "estimated_revenue",
    "estimated_cost",
    "estimated_profit",
    "profit_margin",
    "sales_category",
)


def finish_product_rollup(groups: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Product rows from per-product totals (``total_quantity``, ``price_sum``, ``n_rows``)."""
    with_avg = groups.withColumn("avg_price", amount(F.col("price_sum")) / F.col("n_rows"))
    return add_band(add_margin(add_profit(with_avg, cost_ratio))).select(*PRODUCT_COLUMNS)


def product_sales(merged: DataFrame, cost_ratio: float = COST_RATIO) -> DataFrame:
    """Per (product_id, title, catalog category): units, mean price and derived columns."""
    cat = catalog_category_column(merged.columns)
    groups = merged.groupBy("product_id", "title", F.col(cat).alias("category")).agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum(money(F.col("price"))).alias("price_sum"),
        F.count("*").alias("n_rows"),
    )
    return finish_product_rollup(groups, cost_ratio)


def priced_sales(sales: DataFrame, price_column: str = "price") -> DataFrame:
    """Sale rows reduced to key, filled quantity and filled price."""
    _require(sales, "product_id", "quantity", price_column)
    return sales.select(
        F.col("product_id"),
        filled_count(sales, "quantity").alias("quantity"),
        filled_price(sales, price_column).alias("price"),
    )


def sales_by_product(priced: DataFrame) -> DataFrame:
    """Per-product totals of priced sales, computed before any join.

    Partial aggregation runs before the shuffle, so even a product holding a
    large share of all rows sends one row per task. Each price becomes a decimal once, for both sums.
    """
    exact = F.col("_exact")
    return priced.withColumn("_exact", exact_price(F.col("price"))).groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        money_sum(money(F.col("price"), exact)).alias("price_sum"),
        F.count("*").alias("n_rows"),
        money_sum(line_value(F.col("price"), F.col("quantity"), exact)).alias("line_value_sum"),
    )


def product_rollup_from_totals(
    totals: DataFrame, catalog: DataFrame, cost_ratio: float = COST_RATIO
) -> DataFrame:
    """Product rows from per-product totals and the conformed catalog."""
    lookup = catalog.select("product_id", "title", "category")
    return finish_product_rollup(totals.join(lookup, "product_id", "left"), cost_ratio)


def category_sales_from_totals(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category totals from per-product totals and the conformed catalog."""
    lookup = catalog.select("product_id", "category")
    return (
        totals.join(lookup, "product_id", "left")
        .groupBy("category")
        .agg(amount(money_sum(F.col("line_value_sum"))).alias("total_sales"))
    )


def summary_from_totals(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run summary from per-product totals: sale rows and category groups."""
    lookup = catalog.select("product_id", "category")
    per_category = totals.join(lookup, "product_id", "left").groupBy("category").agg(F.sum("n_rows").alias("n"))
    return per_category.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count("*").alias("n_categories"),
    )


def run_summary(merged: DataFrame) -> DataFrame:
    """Merged row count and number of catalog-category groups, null counted as a group.

    Rows are first counted per category, so the final step reads one row per
    category.  Empty input gives 0 and 0.
    """
    cat = catalog_category_column(merged.columns)
    per_category = merged.groupBy(cat).agg(F.count("*").alias("n"))
    return per_category.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count("*").alias("n_categories"),
    )
