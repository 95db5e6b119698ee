"""What to reorder and what lies idle, from stock counts and recent sales.

A sale's day counts only when it is a valid date that is not after the row's arrival; later days are
typing errors. Sales are reduced to one row per product before they meet the stock table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import sale_day
from stockroom.operators.conform import conform_catalog
from stockroom.operators.metrics import critical_stock, filled_count
from stockroom.operators.rollups import latest_sale_day


def reliable_day(sales: DataFrame, date_formats: Sequence[str] | None = None) -> Column:
    """The day of sale, null when it is not a valid date or lies after the row's arrival."""
    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType, date_formats)
    return F.when(day <= F.col("loaded_at").cast("date"), day)


def reorder_list(sales: DataFrame, inventory: DataFrame, catalog: DataFrame, window_days: int = 28) -> DataFrame:
    """Products below their minimum stock that sold in the latest ``window_days``.

    The suggested quantity refills to the minimum and covers as many more days at the same pace.
    """
    latest = latest_sale_day(sales).first()["as_of"]
    end = F.lit(latest).cast("date")
    day = reliable_day(sales)
    recent = sales.where((day <= end) & (day > F.date_sub(end, window_days)))
    sold = recent.groupBy("product_id").agg(F.sum(filled_count(sales, "quantity")).alias("units_sold")).where("units_sold > 0")
    short = critical_stock(inventory).where("is_critical_stock").join(sold, "product_id")
    titles = conform_catalog(catalog).select("product_id", "title")
    quantity = F.col("min_stock") - F.col("current_stock") + F.col("units_sold")
    return short.join(titles, "product_id", "left").select("product_id", "title", "current_stock", "min_stock", "units_sold", quantity.alias("reorder_quantity"))


def idle_stock(sales: DataFrame, inventory: DataFrame, catalog: DataFrame, idle_days: int = 90) -> DataFrame:
    """Products on hand that have not sold for ``idle_days`` before the latest sale of any product, or ever.

    ``stock_value`` is null where the catalog has no price for the product or a negative one.
    """
    real = sales.select("product_id", F.when(filled_count(sales, "quantity") > 0, reliable_day(sales)).alias("day"))
    last = real.groupBy("product_id").agg(F.max("day").alias("last_sale_day"))
    latest = real.agg(F.max("day")).first()[0]
    stock = critical_stock(inventory).where("current_stock > 0").join(last, "product_id", "left")
    idle = stock.where(F.col("last_sale_day").isNull() | (F.datediff(F.lit(latest).cast("date"), "last_sale_day") >= idle_days))
    lookup = conform_catalog(catalog).select("product_id", "title", "category", "price")
    value = F.when(F.col("price") >= 0, F.col("price") * F.col("current_stock"))
    return idle.join(lookup, "product_id", "left").select("product_id", "title", "category", "current_stock", "last_sale_day", value.alias("stock_value"))
