"""Data-quality checks on small tables built here, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.operators import quality as Q


def products(spark):
    return spark.createDataFrame(
        [(41, "kettle", 0.0, "kitchen"), (77, "lamp", 39.9, "light"), (5003, None, 1250.0, None)],
        "product_id long, title string, price double, category string",
    )


def sales(spark):
    return spark.createDataFrame(
        [(9001, 77, 3, "2024-2-29"), (9002, 77, -1, "2024-03-01 08:15:00"), (9003, 600, 12, "2025-12-31")],
        "sale_id long, product_id long, quantity long, sale_date string",
    )


def inventory(spark):
    return spark.createDataFrame(
        [(41, 0.0, 4), (77, 218.0, 25), (5003, None, None)], "product_id long, current_stock double, min_stock long"
    )


def test_a_failed_check_names_itself(spark):
    faulty = inventory(spark).withColumn("current_stock", F.col("current_stock") / -4)
    with pytest.raises(AssertionError, match="shelf count"):
        Q.assert_passes(Q.check_stock(faulty), "shelf count")


def test_categories_typed_by_sellers_must_be_in_the_catalog(spark):
    typed = sales(spark).withColumn("category", F.when(F.col("sale_id") == 9001, "light").when(F.col("sale_id") == 9002, "Light"))
    assert [(r["category"], r["n_sales"]) for r in Q.check_categories(typed, products(spark)).collect()] == [("Light", 1)]


def test_price_text_rules(spark):
    rows = [(i, t) for i, t in enumerate(["0", None, "-0.01", "-0", "", "NaN", "n/a", "free", "TBD", "12,50", "1d"])]
    catalog = spark.createDataFrame(rows, "id long, price string")
    got = {r["price_text"]: r["reason"] for r in Q.check_prices(catalog).collect()}
    assert got == {
        "-0.01": "negative",
        "free": "not_a_number",
        "TBD": "not_a_number",
        "12,50": "not_a_number",
        "1d": "not_a_number",
    }


def test_stock_rules(spark):
    values = [0.0, None, 5.0, 5.5, float("inf"), float("nan"), -2.0, -1.5]
    inv = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "product_id long, current_stock double")
    got = sorted((r["product_id"], r["reason"]) for r in Q.check_stock(inv).collect())
    assert got == [(3, "fractional"), (4, "fractional"), (6, "negative"), (7, "fractional"), (7, "negative")]


def test_category_comparison_is_exact(spark):
    catalog = spark.createDataFrame([(1, "x")], "id long, category string")
    s = spark.createDataFrame([(1, "X"), (2, None), (3, "x "), (4, "x"), (5, "X")], "sale_id long, category string")
    got = {r["category"]: r["n_sales"] for r in Q.check_categories(s, catalog).collect()}
    assert got == {"X": 2, "x ": 1}


@pytest.mark.parametrize(
    "text,valid",
    [
        ("2025-1-2", True),
        ("2025-10-21T00:00:00", True),
        ("2025-10-21 13:45:10.250", True),
        ("2024-02-29", True),
        ("2025-02-30", False),
        ("2023-02-29", False),
        ("2024-13-01", False),
        ("0000-00-00", False),
        ("2025/10/21", False),
        (" 2025-10-21", False),
        ("2025-10-21T24:00:00", False),
        ("2025-10-21\n", False),
        ("2025-10-21T10:00:00\r\n", False),
        ("", False),
        ("TBD", False),
        (None, False),
    ],
)
def test_sale_date_rule(spark, text, valid):
    df = spark.createDataFrame([(1, 1, text)], "sale_id long, product_id long, sale_date string")
    assert (Q.check_dates(df).count() == 0) == valid


def test_missing_date_column_is_reported(spark):
    df = spark.createDataFrame([(1, 1)], "sale_id long, product_id long")
    with pytest.raises(AssertionError):
        Q.check_dates(df)


def test_gate_counts_every_rule_in_order(spark):
    # Made-up dirty rows for the test: a negative and a junk price, a repeated
    # catalog key, fractional and negative stock, a bad date, an unknown category.
    catalog = spark.createDataFrame(
        [(1, "-3", "x"), (2, "abc", "x"), (2, "5", "y"), (3, None, "y")], "id long, price string, category string"
    )
    inv = spark.createDataFrame([(1, 1.5), (2, -1.0), (3, 2.0)], "product_id long, current_stock double")
    s = spark.createDataFrame(
        [(1, 1, "2025-01-01", "x"), (2, 2, "bad", "Z"), (3, 3, None, None)],
        "sale_id long, product_id long, sale_date string, category string",
    )
    rows = Q.quality_gate(catalog, inv, s).orderBy("check_order").collect()
    assert [r["check_name"] for r in rows] == list(Q.GATE_CHECKS)
    assert [r["n_violations"] for r in rows] == [2, 1, 1, 1, 2, 0, 0, 1, 0]
    with pytest.raises(Q.QualityGateError) as failure:
        Q.run_gate(Q.quality_gate(catalog, inv, s))
    assert failure.value.check_name == "negative_price"


def test_gate_passes_clean_inputs(spark):
    rows = Q.run_gate(Q.quality_gate(products(spark).withColumnRenamed("product_id", "id"), inventory(spark), sales(spark).withColumn("category", F.lit("light"))))
    assert all(r["passed"] for r in rows)


def test_required_columns(spark):
    got = {(r["table"], r["column"]): r["present"] for r in Q.check_columns(spark, sales(spark), products(spark), inventory(spark)).collect()}
    assert all(got.values()) and len(got) == 4


def test_gate_skips_dates_and_categories_that_sales_lack(spark):
    s = spark.createDataFrame([(1, 1), (2, 2)], "sale_id long, product_id long")
    catalog = products(spark).withColumnRenamed("product_id", "id")
    rows = {r["check_name"]: r["n_violations"] for r in Q.quality_gate(catalog, inventory(spark), s).collect()}
    assert rows["invalid_sale_date"] == 0 and rows["unknown_category"] == 0
    assert Q.check_categories(s, catalog).count() == 0
    assert Q.unknown_categories(s, catalog).count() == 0
