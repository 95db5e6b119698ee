"""Secondary rollups built on the main result tables.

Critical sales and daily volume need only per-product or per-day totals, so
they aggregate the sales before meeting any lookup table.  Sums of doubles go
through exact decimals so that results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import sale_day
from stockroom.functions.numeric import amount, line_value, money_sum
from stockroom.operators.metrics import critical_stock, filled_count, filled_price, margin

# Accumulator for sums of doubles under 1e16: exact to 1e-12.
EXACT_DOUBLE = "decimal(28,12)"


def exact_sum(value: Column) -> Column:
    """Sum of a double expression, accumulated exactly and rounded once; larger values add as doubles."""
    exact = value.try_cast(EXACT_DOUBLE)
    rest = F.when(exact.isNull(), value).otherwise(F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.sum(rest)


def critical_sales_by_category(sales: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per catalog category: sale rows, and rows of products below their minimum stock.

    The flag depends only on the product's stock row, so sales are counted per
    product first and the lookups see one row per product.
    """
    per_product = sales.groupBy("product_id").agg(F.count("*").alias("n"))
    flags = critical_stock(inventory).select("product_id", "is_critical_stock")
    lookup = catalog.select("product_id", "category")
    joined = per_product.join(lookup, "product_id", "left").join(flags, "product_id", "left")
    critical = F.coalesce(F.col("is_critical_stock"), F.lit(False))
    return joined.groupBy("category").agg(
        F.sum("n").alias("n_sales"),
        F.coalesce(F.sum(F.when(critical, F.col("n"))), F.lit(0)).cast("long").alias("n_critical"),
    )


def critical_sales_from_merged(merged: DataFrame, category: str = "category_y") -> DataFrame:
    """The same counts from merged sales."""
    return merged.groupBy(F.col(category).alias("category")).agg(
        F.count("*").alias("n_sales"), F.count_if("is_critical_stock").alias("n_critical")
    )


def band_distribution(products: DataFrame) -> DataFrame:
    """Products and units per sales band, the null band included."""
    return products.groupBy("sales_category").agg(
        F.count("*").alias("n_products"), F.sum("total_quantity").alias("total_quantity")
    )


def category_profit(products: DataFrame) -> DataFrame:
    """Estimated revenue, profit and margin per catalog category."""
    sums = products.groupBy("category").agg(
        F.count("*").alias("n_products"),
        exact_sum(F.col("estimated_revenue")).alias("estimated_revenue"),
        exact_sum(F.col("estimated_profit")).alias("estimated_profit"),
    )
    return sums.withColumn("profit_margin", margin(F.col("estimated_profit"), F.col("estimated_revenue")))


def revenue_reconciliation(category_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: summed line values against summed mean-price revenue.

    Both inputs have one row per category after aggregation; the null
    category is matched null-safely.
    """
    rev = products.groupBy("category").agg(exact_sum(F.col("estimated_revenue")).alias("product_revenue"))
    left = category_totals.select(F.col("category").alias("_c1"), "total_sales")
    right = rev.select(F.col("category").alias("_c2"), "product_revenue")
    both = left.join(right, left["_c1"].eqNullSafe(right["_c2"]), "full_outer")
    total = F.coalesce(F.col("total_sales"), F.lit(0.0))
    product = F.coalesce(F.col("product_revenue"), F.lit(0.0))
    # Exactly one side is null when a category appears on one side only.
    category = F.when(F.col("_c1").isNotNull() | F.col("total_sales").isNotNull(), F.col("_c1")).otherwise(
        F.col("_c2")
    )
    return both.select(
        category.alias("category"),
        total.alias("total_sales"),
        product.alias("product_revenue"),
        (total - product).alias("difference"),
    )


def sales_by_day(
    sales: DataFrame, price_column: str = "price", date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Rows, units and value per calendar day of sale; invalid dates form the null day."""
    qty = filled_count(sales, "quantity")
    price = filled_price(sales, price_column)
    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType, date_formats)
    return sales.groupBy(day.alias("sale_day")).agg(
        F.count("*").alias("n_sales"),
        F.sum(qty).alias("total_quantity"),
        amount(money_sum(line_value(price, qty))).alias("total_value"),
    )


def channel_sales(sales: DataFrame, price_column: str = "price") -> DataFrame:
    """Rows, units and value per sales channel; a missing channel is its own group."""
    qty = filled_count(sales, "quantity")
    price = filled_price(sales, price_column)
    return sales.groupBy("channel").agg(
        F.count("*").alias("n_sales"),
        F.sum(qty).alias("total_quantity"),
        amount(money_sum(line_value(price, qty))).alias("total_value"),
    )


def latest_sale_day(sales: DataFrame, date_formats: Sequence[str] | None = None) -> DataFrame:
    """One row: the latest valid calendar day of sale.

    A day after the row itself arrived (``loaded_at``) is a typing error and does not count.
    """
    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType, date_formats)
    if "loaded_at" in sales.columns:
        day = F.when(day <= F.col("loaded_at").cast("date"), day)
    return sales.agg(F.max(day).alias("as_of"))


def stock_cover_days(
    sales: DataFrame,
    inventory: DataFrame,
    window_days: int = 28,
    as_of: str | None = None,
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Days of stock left per stocked product at the recent selling pace.

    Units sold on valid sale days in the ``window_days`` ending at ``as_of``
    (by default the latest valid sale day) give a daily rate; the cover is
    units on hand over that rate, null when the product sold no units.  Sales
    are totalled per product before meeting the stock table.
    """
    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType, date_formats)
    dated = sales.select("product_id", day.alias("sale_day"), filled_count(sales, "quantity").alias("quantity"))
    if as_of is None:
        # One small action: the latest valid day, a single value.
        latest = latest_sale_day(sales, date_formats).first()["as_of"]
        as_of = latest.isoformat() if latest is not None else "0001-01-01"
    end_day = F.to_date(F.lit(as_of))
    windowed = dated.where((F.col("sale_day") <= end_day) & (F.col("sale_day") > F.date_sub(end_day, window_days)))
    units = windowed.groupBy("product_id").agg(F.sum("quantity").alias("units_in_window"))
    stock = inventory.select("product_id", filled_count(inventory, "current_stock").alias("current_stock"))
    joined = stock.join(units, "product_id", "left")
    units_col = F.coalesce(F.col("units_in_window"), F.lit(0).cast("long"))
    daily = units_col / F.lit(float(window_days))
    return joined.select(
        "product_id",
        "current_stock",
        units_col.alias("units_in_window"),
        daily.alias("daily_units"),
        F.when(daily > 0, F.col("current_stock") / daily).alias("cover_days"),
    )
