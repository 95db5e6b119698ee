"""The shop's input tables, as stored in one folder of Parquet files.

A folder holds ``product_catalog`` (landed product records), ``sale_records``
(one row per sale line), ``stock_levels`` (units on hand per product) and
``catalog_feed`` (raw product-API responses), each as ``<name>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CATALOG = "product_catalog"
SALES = "sale_records"
INVENTORY = "stock_levels"
FEED = "catalog_feed"


def table_path(folder: str, name: str) -> str:
    """The Parquet path of one table in a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class ShopInputs:
    """The three inputs of a daily run."""

    catalog: DataFrame
    sales: DataFrame
    inventory: DataFrame


def read_inputs(spark: SparkSession, folder: str) -> ShopInputs:
    """Catalog, sales and inventory of one folder."""
    return ShopInputs(
        catalog=read_table(spark, folder, CATALOG),
        sales=read_table(spark, folder, SALES),
        inventory=read_table(spark, folder, INVENTORY),
    )
