"""Dated category totals of past run dates, as they stood when each date ended.

A run date covers all sales that had arrived by then. The sales are read once: what arrived on each
day is totalled per category, and running sums over these few rows give every date's totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.numeric import amount, line_value, money_sum
from stockroom.operators.audit import sale_flags
from stockroom.operators.keys import catalog_key
from stockroom.operators.metrics import filled_count, filled_price
from stockroom.session import cut_lineage

HISTORY_SCHEMA = "category string, n_sales bigint, total_sales double, run_date date"


def category_history(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per arrival day and catalog category that had valid sales by then.

    Sales that fail the date or category check are left out, but their arrival days count as run
    dates. Sales meet the catalog as totals per product and day.
    """
    flagged = sale_flags(sales, catalog)
    price, units = filled_price(sales, "price"), filled_count(sales, "quantity")
    arrived = flagged.groupBy("product_id", F.col("loaded_at").cast("date").alias("run_date")).agg(
        F.count_if("ok").alias("n_sales"), money_sum(F.when(F.col("ok"), line_value(price, units))).alias("value")
    )
    lookup = catalog.select(F.col(catalog_key(catalog)).alias("product_id"), "category")
    # A few rows for each day; everything below reads them, not the sales.
    daily = cut_lineage(
        arrived.join(lookup, "product_id", "left")
        .groupBy("category", "run_date")
        .agg(F.sum("n_sales").alias("n_sales"), money_sum(F.col("value")).alias("value"))
    )
    last = daily.agg(F.max("run_date")).first()[0]
    first = daily.where("n_sales > 0").groupBy(F.col("category").alias("due_category")).agg(F.min("run_date").alias("first"))
    days = first.select("due_category", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("due_date"))
    due = days.join(daily.select(F.col("run_date").alias("due_date")).distinct(), "due_date", "left_semi")
    same = daily["category"].eqNullSafe(due["due_category"]) & (daily["run_date"] == due["due_date"])
    upto = Window.partitionBy("due_category").orderBy("due_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.struct(*(F.sum(F.col("value")[part]).over(upto).alias(part) for part in ("exact", "rest")))
    return due.join(daily, same, "left").select(
        F.col("due_date").alias("run_date"),
        F.col("due_category").alias("category"),
        F.sum("n_sales").over(upto).alias("n_sales"),
        F.coalesce(amount(value), F.lit(0.0)).alias("total_sales"),
    )


def write_history(history: DataFrame, path: str) -> None:
    """Write each run date's totals under that date, replacing what the date had; others stay."""
    by_date = history.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_date.partitionBy("run_date").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All run dates' totals."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select("run_date", "category", "n_sales", "total_sales")
