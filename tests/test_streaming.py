"""Streaming jobs on sale files landed by the test, stopped and resumed between landings."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stockroom.operators import metrics as M
from stockroom.plans.enrich import sales_metrics
from stockroom.streaming import jobs as SJ

SCHEMA = (
    "sale_id long, product_id long, sale_date string, quantity string, price double, "
    "category string, channel string, loaded_at timestamp"
)

# Made-up sale rows: a repeated row, a late row, junk quantity and dates, a
# product without a catalog row, and an unknown category.
BATCHES = [
    [
        (1, 1, "2025-01-01", "2", 10.0, None, "web", "2025-01-01 10:00:00"),
        (1, 1, "2025-01-01", "2", 10.0, None, "web", "2025-01-01 10:00:00"),
        (2, 2, "2025-1-2", "abc", 5.5, "Kitchen", "app", "2025-01-02 11:00:00"),
    ],
    [
        (3, 2, "2025-01-03", "3", None, "kitchen", "store", "2025-01-03 09:00:00"),
        (4, 9, "not-a-date", "1.7", 2.0, None, None, "2025-01-03 12:00:00"),
        (5, 1, "2024-12-01", "-1", 10.0, None, "web", "2025-01-04 08:00:00"),
    ],
]


@pytest.fixture()
def shop(spark):
    catalog = spark.createDataFrame(
        [(1, "Lamp", "10", "lighting"), (2, "Pan", "5.5", "kitchen")], "id long, title string, price string, category string"
    )
    inventory = spark.createDataFrame([(1, 1.0, 3), (2, 4.0, 1)], "product_id long, current_stock double, min_stock long")
    return catalog, inventory


def _schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def _frame(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA.replace("loaded_at timestamp", "loaded_at string"))
    return df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


def _land(spark, landing, i):
    _frame(spark, BATCHES[i]).write.parquet(f"{landing}/batch={i}")


def _all_sales(spark):
    return _frame(spark, BATCHES[0] + BATCHES[1])


def _run_twice(spark, job):
    work = tempfile.mkdtemp(prefix="stockroom-stream-")
    landing = f"{work}/landing"
    _land(spark, landing, 0)
    first = job(spark, landing, _schema(spark).add("batch", IntegerType()), work)
    _land(spark, landing, 1)
    return first, job(spark, landing, _schema(spark).add("batch", IntegerType()), work)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_category_totals_resume_and_equal_batch(spark, shop):
    catalog, inventory = shop
    first, final = _run_twice(spark, lambda s, l, sc, w: SJ.category_totals(s, l, sc, catalog, w))
    assert {r["category"]: r["total_sales"] for r in first.collect()} == {"lighting": 40.0, "kitchen": 0.0}
    batch = sales_metrics(_all_sales(spark), catalog, inventory)
    assert _rows(final) == _rows(batch.category_sales)


def test_product_rollup_resumes_and_equals_batch(spark, shop):
    catalog, inventory = shop
    _, final = _run_twice(spark, lambda s, l, sc, w: SJ.product_rollup(s, l, sc, catalog, w))
    batch = sales_metrics(_all_sales(spark), catalog, inventory)
    assert _rows(final) == _rows(batch.product_sales)


def test_enriched_append_writes_each_row_once(spark, shop):
    catalog, inventory = shop
    _, final = _run_twice(spark, lambda s, l, sc, w: SJ.enriched_append(s, l, sc, catalog, inventory, w))
    batch = sales_metrics(_all_sales(spark), catalog, inventory).merged
    assert final.count() == 6
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0


def test_quality_counts_resume(spark, shop):
    catalog, _ = shop
    first, final = _run_twice(spark, lambda s, l, sc, w: SJ.quality_counts(s, l, sc, catalog, w))
    assert {r["check_name"]: r["n_violations"] for r in first.collect()} == {
        "invalid_sale_date": 0,
        "unknown_category": 1,
    }
    assert {r["check_name"]: r["n_violations"] for r in final.collect()} == {
        "invalid_sale_date": 1,
        "unknown_category": 1,
    }


def test_merged_columns_match_batch_order(spark, shop):
    catalog, inventory = shop
    batch = sales_metrics(_all_sales(spark), catalog, inventory).merged
    assert batch.columns[-2:] == ["price", "is_critical_stock"] and "quantity" in batch.columns
    assert M.resolve_price_column(batch.columns) == "price"


def test_quality_counts_without_broadcast(spark, shop):
    from stockroom.streaming import sales_stream as S

    catalog, _ = shop
    work = tempfile.mkdtemp(prefix="stockroom-stream-")
    landing = f"{work}/landing"
    for i in (0, 1):
        _land(spark, landing, i)
    schema = _schema(spark).add("batch", IntegerType())
    query = S.start_quality_counts(
        S.read_sales_stream(spark, landing, schema), catalog, SJ.SALES_COLUMNS, f"{work}/t", f"{work}/c",
        max_broadcast_categories=0,
    )
    S.run_to_end(query)
    got = {r["check_name"]: r["n_violations"] for r in S.read_latest(spark, f"{work}/t", ["check_name"]).collect()}
    assert got == {"invalid_sale_date": 1, "unknown_category": 1}
