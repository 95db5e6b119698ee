"""Data-quality checks and the gate that decides whether a run may publish.

Each check returns its violations as a DataFrame, so a team can inspect,
count or store them; :func:`assert_passes` turns a check into a failure.
The gate counts every rule over the raw inputs with one aggregate per input
table, and returns nine numbers: one small action, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from stockroom.functions.dates import sale_day
from stockroom.functions.numeric import numeric_text
from stockroom.functions.text import is_null_token
from stockroom.operators.keys import bad_key_rows, catalog_key, dimension_stats


class QualityCheckError(AssertionError):
    """A data-quality rule found violations."""


class QualityGateError(QualityCheckError):
    """The gate failed; carries the first failing check and the whole gate table."""

    def __init__(self, check_name: str, n_violations: int, gate_rows: list):
        self.check_name, self.n_violations, self.gate_rows = check_name, n_violations, gate_rows
        super().__init__(f"quality gate failed at {check_name}: {n_violations} violations")


def _require(df: DataFrame, table: str, column: str) -> None:
    if column not in df.columns:
        raise QualityCheckError(f"column {column!r} missing in {table}")


# ---------------------------------------------------------------- categories


def distinct_categories(catalog: DataFrame, column: str = "category") -> DataFrame:
    """Distinct non-null categories, compared exactly (case and spaces matter)."""
    return catalog.select(column).where(F.col(column).isNotNull()).distinct()


def unknown_categories(sales: DataFrame, catalog: DataFrame, column: str = "category") -> DataFrame:
    """Distinct non-null sales categories that the catalog lacks."""
    if column not in sales.columns:
        return sales.sparkSession.createDataFrame([], StructType([StructField(column, StringType())]))
    used = distinct_categories(sales, column)
    return used.join(distinct_categories(catalog, column), column, "left_anti")


def check_categories(sales: DataFrame, catalog: DataFrame, column: str = "category") -> DataFrame:
    """Unknown sales categories with the number of sale rows using each.

    Sales are counted per category before the comparison, so only one row per
    category and task is shuffled.  Sales without a category column take the
    catalog's own categories and pass.
    """
    schema = StructType([StructField("category", StringType()), StructField("n_sales", LongType())])
    if column not in sales.columns:
        return sales.sparkSession.createDataFrame([], schema)
    used = (
        sales.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("category"))
        .agg(F.count("*").alias("n_sales"))
    )
    known = distinct_categories(catalog, column).withColumnRenamed(column, "category")
    return used.join(known, "category", "left_anti")


# ---------------------------------------------------------------- prices


def price_reason(value: Column, data_type) -> Column:
    """'negative', 'not_a_number' or null for a raw catalog price."""
    if isinstance(data_type, StringType):
        body = numeric_text(value)
        return F.when(body.cast("double") < 0, F.lit("negative")).when(
            body.isNull() & value.isNotNull() & ~is_null_token(value), F.lit("not_a_number")
        )
    if isinstance(data_type, NumericType):
        return F.when(value.cast("double") < 0, F.lit("negative"))
    return F.lit("not_a_number")


def check_prices(catalog: DataFrame, column: str = "price") -> DataFrame:
    """Catalog rows whose price is negative or not a number; zero and null pass."""
    _require(catalog, "products", column)
    key = catalog_key(catalog)
    reason = price_reason(F.col(column), catalog.schema[column].dataType)
    return catalog.select(
        F.col(key).alias("id"), F.col(column).cast("string").alias("price_text"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- stock


def stock_value(value: Column, data_type) -> tuple[Column, Column]:
    """The stock as a double, and a flag for non-null text that is not a number."""
    if isinstance(data_type, StringType):
        body = numeric_text(value)
        return body.cast("double"), body.isNull() & value.isNotNull() & ~is_null_token(value)
    return value.cast("double"), F.lit(False)


def stock_reasons(value: Column, data_type) -> Column:
    """Array of reasons a stock value fails: 'fractional' and/or 'negative'."""
    number, junk = stock_value(value, data_type)
    fractional = junk | (~F.isnan(number) & ((number % 1) != 0))
    negative = number < 0
    return F.filter(
        F.array(F.when(fractional, F.lit("fractional")), F.when(negative, F.lit("negative"))),
        lambda r: r.isNotNull(),
    )


def check_stock(inventory: DataFrame, column: str = "current_stock") -> DataFrame:
    """Stock rows with fractional (infinities included) or negative units; one row per reason.

    Null, NaN, zero and whole values such as 5.0 pass.
    """
    _require(inventory, "inventory", column)
    dtype = inventory.schema[column].dataType
    number, _ = stock_value(F.col(column), dtype)
    return inventory.select(
        "product_id", number.alias(column), F.explode(stock_reasons(F.col(column), dtype)).alias("reason")
    )


# ---------------------------------------------------------------- dates


def invalid_date(sales: DataFrame, column: str = "sale_date", formats: Sequence[str] | None = None) -> Column:
    """A predicate true on sale rows whose date is missing or invalid."""
    return sale_day(F.col(column), sales.schema[column].dataType, formats).isNull()


def check_dates(sales: DataFrame, column: str = "sale_date", formats: Sequence[str] | None = None) -> DataFrame:
    """Sale rows whose date is missing or not a valid date in the accepted formats."""
    _require(sales, "sales", column)
    return sales.where(invalid_date(sales, column, formats)).select("sale_id", "product_id", column)


# ---------------------------------------------------------------- columns

REQUIRED_COLUMNS = (
    ("sale_records", "product_id"),
    ("product_catalog", "price"),
    ("stock_levels", "current_stock"),
    ("sale_records", "sale_date"),
)


def check_columns(spark: SparkSession, sales: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Whether each required column is present, by exact name; reads schemas only."""
    frames = {"sale_records": sales, "product_catalog": catalog, "stock_levels": inventory}
    rows = [(t, c, c in frames[t].columns) for t, c in REQUIRED_COLUMNS]
    schema = StructType(
        [StructField("table", StringType()), StructField("column", StringType()), StructField("present", BooleanType())]
    )
    return spark.createDataFrame(rows, schema)


def require_columns(sales: DataFrame, catalog: DataFrame, inventory: DataFrame) -> None:
    """Fail with an error naming the first missing required column."""
    frames = {"sale_records": sales, "product_catalog": catalog, "stock_levels": inventory}
    for table, column in REQUIRED_COLUMNS:
        if column not in frames[table].columns:
            raise QualityCheckError(f"column {column!r} missing in {table}")


# ---------------------------------------------------------------- gate

GATE_CHECKS = (
    "negative_price",
    "fractional_stock",
    "negative_stock",
    "unknown_category",
    "invalid_sale_date",
    "bad_sales_key",
    "bad_inventory_key",
    "repeated_catalog_key",
    "repeated_inventory_key",
)


def _rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One (check_name, n_violations) row per column of a one-row aggregate."""
    pairs = [F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("n_violations")) for n in names]
    return df.select(F.inline(F.array(*pairs)))


def quality_gate(
    catalog: DataFrame,
    inventory: DataFrame,
    sales: DataFrame,
    date_column: str = "sale_date",
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Violation counts of every rule on the raw inputs, nine rows in check order.

    Sales are scanned once: rows are counted per sales category together with
    their invalid dates and bad keys, and only the per-category counts meet
    the catalog's categories.  The date rule is skipped (0) when sales have no
    date column.
    """
    price_col = catalog.schema["price"].dataType
    cat_counts = catalog.agg(F.count_if(price_reason(F.col("price"), price_col).isNotNull()).alias("negative_price"))

    stock_type = inventory.schema["current_stock"].dataType
    reasons = stock_reasons(F.col("current_stock"), stock_type)
    inv_counts = inventory.agg(
        F.count_if(F.array_contains(reasons, "fractional")).alias("fractional_stock"),
        F.count_if(F.array_contains(reasons, "negative")).alias("negative_stock"),
    )

    date_bad = invalid_date(sales, date_column, date_formats) if date_column in sales.columns else F.lit(False)
    has_category = "category" in sales.columns
    category = F.col("category") if has_category else F.lit(None).cast("string")
    per_category = sales.groupBy(category.alias("category")).agg(
        F.count("*").alias("n"),
        F.count_if(date_bad).alias("bad_date"),
        F.count_if(bad_key_rows(sales)).alias("bad_key"),
    )
    known = distinct_categories(catalog).withColumn("known", F.lit(True))
    flagged = per_category.join(known, "category", "left")
    unknown = F.col("category").isNotNull() & F.col("known").isNull()
    sale_counts = flagged.agg(
        F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).alias("unknown_category"),
        F.coalesce(F.sum("bad_date"), F.lit(0)).alias("invalid_sale_date"),
        F.coalesce(F.sum("bad_key"), F.lit(0)).alias("bad_sales_key"),
    )

    cat_keys = dimension_stats(catalog, catalog_key(catalog)).select(
        F.col("repeated").alias("repeated_catalog_key")
    )
    inv_keys = dimension_stats(inventory, "product_id").select(
        F.col("bad").alias("bad_inventory_key"), F.col("repeated").alias("repeated_inventory_key")
    )

    parts = [
        _rows(cat_counts, ["negative_price"]),
        _rows(inv_counts, ["fractional_stock", "negative_stock"]),
        _rows(sale_counts, ["unknown_category", "invalid_sale_date", "bad_sales_key"]),
        _rows(cat_keys, ["repeated_catalog_key"]),
        _rows(inv_keys, ["bad_inventory_key", "repeated_inventory_key"]),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    order = F.create_map(*[x for i, n in enumerate(GATE_CHECKS, 1) for x in (F.lit(n), F.lit(i))])
    return counts.select(
        F.element_at(order, F.col("check_name")).cast("int").alias("check_order"),
        "check_name",
        "n_violations",
        (F.col("n_violations") == 0).alias("passed"),
    )


def run_gate(gate: DataFrame) -> list:
    """Run the gate as its own action; raise naming the first failing check."""
    rows = sorted(gate.collect(), key=lambda r: r["check_order"])
    for r in rows:
        if not r["passed"]:
            raise QualityGateError(r["check_name"], r["n_violations"], rows)
    return rows


def assert_passes(violations: DataFrame, what: str) -> None:
    """Fail when a check returned any row, reporting how many."""
    n = violations.count()
    if n:
        raise QualityCheckError(f"{what}: {n} violations")
