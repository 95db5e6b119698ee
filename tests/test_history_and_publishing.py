"""Catalog versions, dated totals, runs from the original sources, and runs that set bad rows apart."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from stockroom.functions.dates import sale_day
from stockroom.operators.audit import sale_flags
from stockroom.plans.backfill import category_history, read_history, write_history
from stockroom.plans.daily_job import OUTPUTS, daily_sales_job, output_path, read_product_sales, run_from_sources
from stockroom.plans.enrich import sales_metrics
from stockroom.plans.quarantine import publish_without_flagged
from stockroom.sources.http import PageError, fetch_all_pages
from stockroom.sources.tables import ShopInputs, read_inputs

RECORDS = "id long, fetched_at timestamp_ntz, fetch_id long, position int, title string, price string, category string"
START = dt.datetime(2025, 1, 30)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dated_totals_are_replaced_and_end_with_all_valid_sales(spark, odd, tmp_path):
    i = read_inputs(spark, odd)
    path = str(tmp_path / "history")
    history = category_history(i.sales, i.catalog)
    write_history(history, path)
    first = rows_of(read_history(spark, path))
    write_history(history, path)
    assert rows_of(read_history(spark, path)) == first
    last = read_history(spark, path).where(F.col("run_date") == max(r[0] for r in first))
    assert last.agg(F.sum("n_sales")).first()[0] == sale_flags(i.sales, i.catalog).where("ok").count()
    write_history(category_history(i.sales.limit(0), i.catalog), path)
    assert rows_of(read_history(spark, path)) == first


# Products and pages are made up for the test.
PRODUCTS = [{"id": i, "title": f"Lamp, \"no. {i}\" ü", "price": i + 0.5, "category": "light" if i % 2 else None} for i in range(1, 13)]


def pages_of(spark, folder, bodies: list[str | None]):
    """A list of pages, each a file; None stands for a page that isn't there."""
    os.makedirs(folder)
    for i, body in enumerate(bodies):
        if body is not None:
            with open(f"{folder}/page{i}.json", "w", encoding="utf-8") as f:
                f.write(body)
    return spark.createDataFrame([(i, f"file://{folder}/page{i}.json") for i in range(len(bodies))], "fetch_id long, source_url string")


@pytest.fixture()
def exports(tmp_path):
    sales, stock = tmp_path / "sales.csv", tmp_path / "stock.csv"
    sales.write_text("sale_id,product_id,sale_date,quantity,price\n" + "".join(f"{i},{i % 12 + 1},2025-03-0{i % 9 + 1},{i % 5},{i / 4}\n" for i in range(60)))
    stock.write_text("product_id,current_stock,min_stock\n" + "".join(f"{i},{i * 3},10\n" for i in range(1, 12)))
    return str(sales), str(stock)


def test_a_run_from_sources_does_not_depend_on_how_pages_are_cut(spark, tmp_path, exports):
    results = []
    for size in (5, 12):
        bodies = [json.dumps(PRODUCTS[i : i + size], indent=size % 2 or None) for i in range(0, 12, size)]
        root = str(tmp_path / f"out{size}")
        run = run_from_sources(pages_of(spark, tmp_path / f"pages{size}", [*bodies, "[]"]), *exports, root, "2025-03-09")
        assert run.published
        results.append(rows_of(read_product_sales(spark, root, "2025-03-09")))
    assert results[0] == results[1] and len(results[0]) == 12
    assert ("light", 'Lamp, "no. 1" ü') in {(r[2], r[1]) for r in results[0]}


@pytest.mark.parametrize("bad", [None, '{"error": "busy"}', "[1]", "[null]", '[{"id": "x"}]', "[] []", '[{"id": 1}'])
def test_one_bad_page_stops_the_run_before_any_output(spark, tmp_path, exports, bad):
    good = json.dumps(PRODUCTS)
    pages = pages_of(spark, tmp_path / "pages", [good, bad, good])
    with pytest.raises(PageError, match="page1.json"):
        run_from_sources(pages, *exports, str(tmp_path / "out"), "2025-03-09")
    assert not (tmp_path / "out").exists()


def test_pages_come_back_as_written(spark, tmp_path):
    pages = pages_of(spark, tmp_path / "pages", [json.dumps(PRODUCTS)])
    got = [(r["id"], r["title"], r["price"], r["category"]) for r in fetch_all_pages(pages).orderBy("id").collect()]
    assert got == [(p["id"], p["title"], str(p["price"]), p["category"]) for p in PRODUCTS]


def test_flagged_rows_are_set_apart_and_the_rest_is_published(spark, odd, tmp_path):
    i = read_inputs(spark, odd)
    root, date = str(tmp_path / "out"), "2025-12-31"
    assert publish_without_flagged(i, root, date).published

    def read(name):
        return spark.read.parquet(output_path(root, name, date))

    assert read("merged").count() + read("set_apart_sales").count() == i.sales.count()
    for name, table in (("sales", i.sales), ("products", i.catalog), ("inventory", i.inventory)):
        assert list(map(repr, rows_of(read(name)))) == list(map(repr, rows_of(table)))  # snapshots keep the unchanged inputs
    reasons = {x for name in ("sales", "products", "inventory") for r in read(f"set_apart_{name}").select("reasons").distinct().collect() for x in r[0]}
    assert reasons == {"invalid_sale_date", "unknown_category", "negative", "not_a_number", "fractional"}
    known = [r[0] for r in i.catalog.select("category").distinct().collect() if r[0] is not None]
    good = i.sales.where(sale_day(F.col("sale_date")).isNotNull() & (F.col("category").isNull() | F.col("category").isin(known)))
    expected = sales_metrics(good, i.catalog, i.inventory).product_sales
    assert rows_of(read_product_sales(spark, root, date)) == rows_of(expected)


def test_clean_input_is_published_like_a_plain_run(spark, tmp_path):
    day = dt.datetime(2025, 3, 1)
    inputs = ShopInputs(
        catalog=spark.createDataFrame([(1, "Lamp", "2.5", "light"), (2, "Desk", None, None)], "id long, title string, price string, category string"),
        sales=spark.createDataFrame([(n, n % 3 + 1, "2025-03-01", "2", 1.5, None, day) for n in range(9)], "sale_id long, product_id long, sale_date string, quantity string, price double, category string, loaded_at timestamp_ntz"),
        inventory=spark.createDataFrame([(1, 3.0, 5), (2, None, 1)], "product_id long, current_stock double, min_stock long"),
    )
    contents = []
    for name, job in (("plain", daily_sales_job), ("checked", publish_without_flagged)):
        root = str(tmp_path / name)
        assert job(inputs, root, "2025-03-01").published
        outputs = [(folder, spark.read.format("text" if kind == "csv" else kind).load(output_path(root, folder, "2025-03-01"))) for _, folder, kind in OUTPUTS]
        contents.append({folder: rows_of(df) for folder, df in outputs})
    assert contents[0] == contents[1]
