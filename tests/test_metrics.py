"""Metrics on a published sample run and on an edge-case fixture."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stockroom.functions.numeric import fill_count
from stockroom.operators import metrics as M
from stockroom.operators.approx import approx_best_sellers
from stockroom.operators.ranking import best_sellers, top_products
from stockroom.operators.rollups import stock_cover_days
from stockroom.plans.enrich import enrich_sales, metrics_from_merged, sales_metrics

# The published sample run: (product_id, category, quantity, price, stock, minimum).
SAMPLE = [
    (1, "men's clothing", 2, 109.95, 5, 2),
    (2, "men's clothing", 1, 22.30, 10, 4),
    (3, "men's clothing", 3, 55.99, 1, 2),
    (4, "men's clothing", 1, 15.99, 8, 3),
    (5, "jewelery", 5, 695.00, 0, 1),
    (6, "jewelery", 2, 168.00, 3, 2),
    (7, "jewelery", 1, 9.99, 12, 4),
    (8, "jewelery", 4, 64.99, 6, 2),
    (9, "electronics", 3, 109.95, 2, 3),
    (10, "electronics", 1, 114.99, 0, 2),
    (11, "electronics", 2, 599.00, 7, 3),
    (12, "electronics", 1, 149.99, 5, 2),
]


@pytest.fixture(scope="module")
def sample(spark):
    catalog = spark.createDataFrame(
        [(p, f"T{p}", 1.0, c) for p, c, *_ in SAMPLE], "id long, title string, price double, category string"
    )
    sales = spark.createDataFrame(
        [(p, p, f"2025-10-{19 + p}", q, pr) for p, _, q, pr, _, _ in SAMPLE],
        "sale_id long, product_id long, sale_date string, quantity long, price double",
    )
    inventory = spark.createDataFrame(
        [(p, s, m) for p, _, _, _, s, m in SAMPLE], "product_id long, current_stock long, min_stock long"
    )
    return sales_metrics(sales, catalog, inventory)


def test_sample_category_totals(sample):
    got = {r["category"]: r["total_sales"] for r in sample.category_sales.collect()}
    assert got.keys() == {"electronics", "jewelery", "men's clothing"}
    for cat, total in {"electronics": 1792.83, "jewelery": 4080.95, "men's clothing": 426.16}.items():
        assert math.isclose(got[cat], total, abs_tol=1e-9)


def test_sample_products(sample):
    rows = {r["product_id"]: r for r in sample.product_sales.collect()}
    assert len(rows) == 12 and {r["sales_category"] for r in rows.values()} == {"bajas"}
    five = rows[5]
    assert (five["estimated_revenue"], five["estimated_cost"], five["estimated_profit"]) == (3475.0, 2085.0, 1390.0)
    assert math.isclose(five["profit_margin"], 0.4)


def test_sample_top_five_and_flags(sample):
    top = [r["product_id"] for r in top_products(sample.product_sales).collect()]
    assert top == [5, 8, 9, 3, 11]
    ranks = [r["product_id"] for r in best_sellers(sample.product_sales).collect()]
    assert ranks[:5] == top
    critical = {r["product_id"] for r in sample.merged.where("is_critical_stock").collect()}
    assert critical == {3, 5, 9, 10}
    assert sample.merged.count() == 12


@pytest.fixture(scope="module")
def edge(spark):
    catalog = spark.createDataFrame(
        [(1, "A", "10.0", "x"), (2, "B", "20.0", "x"), (3, "C", "30.0", "y"), (4, "D", "40.0", "y"), (5, "E", "50.0", "z")],
        "id long, title string, price string, category string",
    )
    inventory = spark.createDataFrame(
        [(1, 2.0, 2), (2, None, 1), (3, 5.0, 1), (5, 0.0, 9)], "product_id long, current_stock double, min_stock long"
    )
    sales = spark.createDataFrame(
        [(1, 1, "1", 10.0), (2, 1, "9", 20.0), (3, 2, "11", None), (4, 3, "0", 30.0), (5, 4, "-2", 40.0), (6, 99, "51", 1.0)],
        "sale_id long, product_id long, quantity string, price double",
    )
    return sales, catalog, inventory


def test_edge_products(spark, edge):
    m = sales_metrics(*edge)
    rows = {r["product_id"]: r for r in m.product_sales.collect()}
    expect = {
        99: (None, 51, 1.0, 51.0, "altas"),
        2: ("x", 11, 0.0, 0.0, "medias"),
        1: ("x", 10, 15.0, 150.0, "bajas"),
        3: ("y", 0, 30.0, 0.0, "sin_ventas"),
        4: ("y", -2, 40.0, -80.0, None),
    }
    assert set(rows) == set(expect)
    for pid, (cat, qty, avg, rev, band) in expect.items():
        r = rows[pid]
        assert (r["category"], r["total_quantity"], r["sales_category"]) == (cat, qty, band)
        assert math.isclose(r["avg_price"], avg) and math.isclose(r["estimated_revenue"], rev)
    assert rows[4]["profit_margin"] == 0.0 and rows[2]["profit_margin"] == 0.0
    cats = {r["category"]: r["total_sales"] for r in m.category_sales.collect()}
    assert cats == {"x": 190.0, "y": -80.0, None: 51.0}
    flags = {r["product_id"]: r["is_critical_stock"] for r in m.merged.collect()}
    assert flags == {1: False, 2: True, 3: False, 4: False, 99: False}


def test_pre_aggregated_rollups_equal_merged_rollups(spark, edge):
    fast = sales_metrics(*edge)
    slow = metrics_from_merged(M.merged_sales(enrich_sales(*edge)))
    assert sorted(fast.product_sales.collect(), key=str) == sorted(slow.product_sales.collect(), key=str)
    assert sorted(fast.category_sales.collect(), key=str) == sorted(slow.category_sales.collect(), key=str)


@pytest.mark.parametrize(
    "total,band",
    [(-1, None), (0, "sin_ventas"), (1, "bajas"), (10, "bajas"), (11, "medias"), (50, "medias"), (51, "altas"),
     (999999, "altas"), (1000000, None)],
)
def test_band_edges(spark, total, band):
    df = spark.createDataFrame([(total,)], "total_quantity long")
    assert M.add_band(df).first()["sales_category"] == band


def test_price_from_inventory_wins_when_all_inputs_have_one(spark, edge):
    sales, catalog, inventory = edge
    inv = inventory.withColumn("price", inventory["current_stock"] * 0 + 7.0)
    merged = M.merged_sales(enrich_sales(sales, catalog, inv))
    assert M.resolve_price_column(merged.columns) == "price"
    assert {r["price"] for r in merged.where("product_id = 1").collect()} == {7.0}


def test_no_price_column_is_an_error():
    with pytest.raises(KeyError):
        M.resolve_price_column(["sale_id", "quantity"])


def test_empty_sales_give_empty_typed_tables(spark, edge):
    sales, catalog, inventory = edge
    m = sales_metrics(sales.limit(0), catalog, inventory)
    assert m.product_sales.count() == 0 and m.category_sales.count() == 0
    assert M.run_summary(m.merged).first().asDict() == {"n_rows": 0, "n_categories": 0}


def test_approx_products_per_category_is_close(spark, sf001):
    from stockroom import jobs

    exact = {
        r["category"]: r["n"]
        for r in jobs.merged_sales(spark, sf001).groupBy(F.col("category_y").alias("category"))
        .agg(F.countDistinct("product_id").alias("n")).collect()
    }
    approx = {r["category"]: r["n_products"] for r in jobs.approx_products_per_category(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for cat, n in exact.items():
        assert abs(approx[cat] - n) <= max(5, 0.05 * n)


def test_approx_best_sellers_bounds(spark, sf001):
    from stockroom import jobs

    eps, k = 0.001, 5
    products = {r["product_id"]: r["total_quantity"] for r in jobs.product_sales(spark, sf001).collect()}
    n_total = sum(products.values())
    est = {r["product_id"]: r["est_quantity"] for r in jobs.approx_best_sellers(spark, sf001, k, eps).collect()}
    kth = sorted(products.values(), reverse=True)[k - 1]
    assert all(abs(est[p] - products[p]) <= eps * n_total for p in est)
    assert all(p in est for p, q in products.items() if q > kth + 2 * eps * n_total)
    assert all(products[p] >= kth - 2 * eps * n_total for p in est)


def test_daily_sketches_merge_to_category_counts(spark, sf001):
    from stockroom import jobs
    from stockroom.operators.approx import products_over_days

    sketches = jobs.daily_category_products(spark, sf001)
    merged = {r["category"]: r["n_products"] for r in products_over_days(sketches).collect()}
    exact = {
        r["category"]: r["n"]
        for r in jobs.merged_sales(spark, sf001).groupBy(F.col("category_y").alias("category"))
        .agg(F.countDistinct("product_id").alias("n")).collect()
    }
    assert merged.keys() == exact.keys()
    for cat, n in exact.items():
        assert abs(merged[cat] - n) <= max(5, 0.05 * n)
    one_day = sketches.where("sale_day = date'2025-06-02'").collect()
    assert one_day and all(r["n_products"] >= 1 for r in one_day)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_any_finite_price_counts_in_full(spark, edge, ansi):
    _, catalog, inventory = edge
    sales = spark.createDataFrame(
        [(1, 1, "1", 1e19), (2, 3, "3", 0.0000004), (3, 5, "2", 1e300), (4, 2, "5000000000", 0.1), (5, 2, "1", 0.2)],
        "sale_id long, product_id long, quantity string, price double",
    )
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        m = sales_metrics(sales, catalog, inventory)
        totals = {r["category"]: r["total_sales"] for r in m.category_sales.collect()}
        prices = {r["product_id"]: r["avg_price"] for r in m.product_sales.collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert totals == {"x": pytest.approx(1e19 + 5e8), "y": pytest.approx(0.0000012, rel=1e-12), "z": 2e300}
    assert prices == {1: 1e19, 3: 0.0000004, 5: 1e300, 2: pytest.approx(0.15)}


def test_best_sellers_hold_when_returns_nearly_cancel_sales(spark):
    # Made-up sales: 3,000 products whose units all come back, and one that keeps its own.
    rows = [(p, q) for p in range(2, 3002) for q in ("100", "-100")] + [(1, "1000")]
    sales = spark.createDataFrame(rows, "product_id long, quantity string").repartition(8)
    assert [tuple(r) for r in approx_best_sellers(sales, 1).collect()] == [(1, 1000)]


def test_fractional_counts_keep_their_whole_digits(spark):
    texts = ["4.99999999999999999999", "9007199254740993.5", "-2.7", ".5", "3.", "1e3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(fill_count(df["t"])).collect()] == [4, 9007199254740993, -2, 0, 3, 1000]


def test_a_sale_dated_after_its_arrival_does_not_move_the_cover_window(spark):
    sales = spark.sql(
        "select * from values (1L, '2025-03-01', '28', timestamp'2025-03-02 08:00:00'),"
        " (1L, '9999-12-31', '5', timestamp'2025-03-02 08:00:00') as t(product_id, sale_date, quantity, loaded_at)"
    )
    stock = spark.createDataFrame([(1, 10.0)], "product_id long, current_stock double")
    assert stock_cover_days(sales, stock).first()["cover_days"] == 10.0
