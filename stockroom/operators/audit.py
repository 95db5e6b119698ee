"""Audits of the raw inputs: what arrived, copies, reused ids, late and orphan rows.

None of these change the data; they report on it.  Every one is a grouped
aggregate whose partial aggregation runs before the shuffle, so groups of
identical rows or a hot product collapse to one row per task early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import sale_day
from stockroom.functions.numeric import amount, line_value, money_sum
from stockroom.operators.keys import catalog_key
from stockroom.operators.metrics import filled_count, filled_price
from stockroom.operators.quality import check_categories, invalid_date


def ingest_profile(catalog: DataFrame, sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Rows and top-level columns delivered by each input."""
    parts = [
        df.agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("source"), "n_rows", F.lit(len(df.columns)).alias("n_columns")
        )
        for name, df in (("products", catalog), ("sales", sales), ("inventory", inventory))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _row_groups(sales: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies (nulls and NaN compare equal)."""
    return sales.groupBy(*[F.col(f"`{c}`") for c in sales.columns]).agg(F.count("*").alias("n_copies"))


def repeated_sale_rows(sales: DataFrame) -> DataFrame:
    """Rows delivered more than once with identical content, with their number of copies.

    Copies are counted before the shuffle, so a row delivered very often sends one row per task.
    """
    return _row_groups(sales).where(F.col("n_copies") > 1)


def reused_sale_ids(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """Ids carried by at least two rows that differ in some column."""
    per_id = _row_groups(sales).groupBy(key).agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_distinct"))
    return per_id.where(F.col("n_distinct") >= 2)


def late_sale_rows(
    sales: DataFrame, max_days: int = 2, date_formats: Sequence[str] | None = None
) -> DataFrame:
    """Rows with a valid sale date that arrived more than ``max_days`` calendar days after it."""
    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType, date_formats)
    days_late = F.datediff(F.col("loaded_at").cast("date"), day)
    return sales.select(
        "sale_id", "product_id", "sale_date", "loaded_at", days_late.cast("int").alias("days_late")
    ).where(F.col("days_late") > max_days)


def orphan_sales(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products sold but missing from the catalog, with rows, units and value.

    Sales are totalled per product first; only those totals meet the catalog.
    """
    qty = filled_count(sales, "quantity")
    price = filled_price(sales, "price")
    totals = sales.groupBy("product_id").agg(
        F.count("*").alias("n_sales"),
        F.sum(qty).alias("total_quantity"),
        amount(money_sum(line_value(price, qty))).alias("total_value"),
    )
    known = catalog.select(F.col(catalog_key(catalog)).alias("product_id"))
    return totals.join(known, "product_id", "left_anti").select(
        "product_id", "n_sales", "total_quantity", "total_value"
    )


def sale_flags(
    sales: DataFrame,
    catalog: DataFrame,
    date_formats: Sequence[str] | None = None,
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Sale rows with the reasons they fail the date and category checks.

    Adds ``reasons`` (``invalid_sale_date`` then ``unknown_category``) and
    ``ok``.  The unknown categories are aggregated first; they are broadcast
    only after counting shows they are few, otherwise joined by shuffle.
    """
    flagged = sales.withColumn("_bad_date", invalid_date(sales, "sale_date", date_formats))
    if "category" in sales.columns:
        unknown = check_categories(sales, catalog).select(
            F.col("category").alias("_unknown_category"), F.lit(True).alias("_unknown")
        )
        if unknown.count() <= max_broadcast_rows:
            flagged = flagged.join(
                F.broadcast(unknown), flagged["category"] == unknown["_unknown_category"], "left"
            ).drop("_unknown_category")
        else:
            # A shuffle join would send every row without a category (most of
            # them) to one task; those rows can never match, so only rows with
            # a category meet the join.
            with_category = flagged.where(F.col("category").isNotNull())
            joined = with_category.join(
                unknown, with_category["category"] == unknown["_unknown_category"], "left"
            ).drop("_unknown_category")
            without = flagged.where(F.col("category").isNull()).withColumn("_unknown", F.lit(None).cast("boolean"))
            flagged = joined.unionByName(without)
        bad_cat = F.coalesce(F.col("_unknown"), F.lit(False))
    else:
        bad_cat = F.lit(False)
    reasons = F.filter(
        F.array(
            F.when(F.col("_bad_date"), F.lit("invalid_sale_date")),
            F.when(bad_cat, F.lit("unknown_category")),
        ),
        lambda r: r.isNotNull(),
    )
    out = flagged.withColumn("reasons", reasons).withColumn("ok", F.size("reasons") == 0)
    return out.select(*sales.columns, "reasons", "ok")
