"""Streaming jobs over a landing folder of sale files, run to the end of what has landed.

Each job runs its query with an available-now trigger from a checkpoint
folder, so calling it again after more files land resumes from the saved
progress.  Results are read back from the job's target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators.metrics import PRODUCT_COLUMNS
from stockroom.streaming import sales_stream as S
from stockroom.streaming import stock_alerts as SA

SALES_COLUMNS = ("sale_id", "product_id", "sale_date", "quantity", "price", "category", "channel", "loaded_at")


def _paths(work: str) -> tuple[str, str]:
    return f"{work.rstrip('/')}/table", f"{work.rstrip('/')}/checkpoint"


def category_totals(spark: SparkSession, landing, schema, catalog: DataFrame, work: str) -> DataFrame:
    """Run the category-totals stream to the end of what landed; return the totals."""
    target, checkpoint = _paths(work)
    stream = S.read_sales_stream(spark, landing, schema)
    S.run_to_end(S.start_category_totals(stream, catalog, SALES_COLUMNS, target, checkpoint))
    return S.read_category_totals(spark, target)


def product_rollup(spark: SparkSession, landing, schema, catalog: DataFrame, work: str) -> DataFrame:
    """Run the product-rollup stream to the end of what landed; return the products."""
    target, checkpoint = _paths(work)
    stream = S.read_sales_stream(spark, landing, schema)
    S.run_to_end(S.start_product_rollup(stream, catalog, SALES_COLUMNS, target, checkpoint))
    return S.read_latest(spark, target, ["product_id"]).select(*PRODUCT_COLUMNS)


def enriched_append(
    spark: SparkSession, landing, schema, catalog: DataFrame, inventory: DataFrame, work: str
) -> DataFrame:
    """Run the enriched append to the end of what landed; return the target table."""
    target, checkpoint = _paths(work)
    stream = S.read_sales_stream(spark, landing, schema)
    S.run_to_end(S.start_enriched_append(stream, catalog, inventory, SALES_COLUMNS, target, checkpoint))
    return spark.read.parquet(target)


def quality_counts(spark: SparkSession, landing, schema, catalog: DataFrame, work: str) -> DataFrame:
    """Run the quality-count stream to the end of what landed; return the counts."""
    target, checkpoint = _paths(work)
    stream = S.read_sales_stream(spark, landing, schema)
    S.run_to_end(S.start_quality_counts(stream, catalog, SALES_COLUMNS, target, checkpoint))
    return S.read_latest(spark, target, ["check_name"])


def stock_alerts(spark: SparkSession, landing, schema, inventory: DataFrame, work: str) -> DataFrame:
    """Run the stock-alert stream to the end of what landed; return all alerts so far."""
    target, checkpoint = _paths(work)
    stream = S.read_sales_stream(spark, landing, schema)
    S.run_to_end(SA.start_stock_alerts(stream, inventory, target, checkpoint))
    return SA.read_stock_alerts(spark, target)
