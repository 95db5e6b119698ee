"""Sources, sinks, the daily job, the feed parser and plan shapes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockroom import jobs
from stockroom.plans import daily_job as D
from stockroom.sources import csv as CSV
from stockroom.sources.http import with_problems
from stockroom.sources.tables import ShopInputs


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stockroom-test-")


def clean_inputs(spark):
    catalog = spark.createDataFrame(
        [(1, "Lamp ", "10.5", "lighting"), (2, 'Mug, "big"', "3", "kitchen"), (3, None, "7", "kitchen")],
        "id long, title string, price string, category string",
    )
    sales = spark.createDataFrame(
        [(10, 1, "2025-01-02", "2", 10.5, "lighting"), (11, 2, "2025-1-3", "5", 3.0, None), (12, 3, "2025-01-04", "1", 7.0, None)],
        "sale_id long, product_id long, sale_date string, quantity string, price double, category string",
    )
    inventory = spark.createDataFrame(
        [(1, 1.0, 3), (2, 9.0, 1), (3, 0.0, 0)], "product_id long, current_stock double, min_stock bigint"
    )
    return ShopInputs(catalog, sales, inventory)


def test_csv_round_trip_keeps_text(spark, scratch):
    rows = [(1, "trailing ", 1.5), (2, 'a, "quoted" word', None), (3, "", 2.0), (4, None, 3.0), (5, "two\nlines", 4.0)]
    df = spark.createDataFrame(rows, "id long, title string, v double")
    path = os.path.join(scratch, "out")
    CSV.write_csv(df, path)
    back = CSV.read_csv(spark, path, {"id": "bigint", "v": "double"}, multi_line=True).orderBy("id").collect()
    assert [(r["id"], r["title"], r["v"]) for r in back] == [(1, "trailing ", 1.5), (2, 'a, "quoted" word', None), (3, None, 2.0), (4, None, 3.0), (5, "two\nlines", 4.0)]


def test_csv_null_tokens(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w") as f:
        f.write("quantity,sale_id\nNA,1\n n/a,2\n-nan,3\n7 ,4\n")
    got = {r["sale_id"]: r["quantity"] for r in CSV.read_csv(spark, path).collect()}
    assert got == {1: None, 2: " n/a", 3: None, 4: "7 "}


def test_failed_gate_publishes_nothing(spark, scratch):
    i = clean_inputs(spark)
    bad = ShopInputs(i.catalog.withColumn("price", F.lit("-1")), i.sales, i.inventory)
    with pytest.raises(D.QualityGateError) as failure:
        D.daily_sales_job(bad, scratch, "2025-01-06")
    assert failure.value.check_name == "negative_price"
    outputs = {r["output"]: r["complete"] for r in D.run_outputs(spark, scratch, "2025-01-06").collect()}
    assert outputs == {
        "raw_products": True, "raw_sales": True, "raw_inventory": True, "merged": False,
        "ventas_categoria": False, "ventas_producto": False, "report": False,
    }


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    for job in (jobs.product_sales, jobs.category_sales, jobs.quality_gate, jobs.merged_sales, jobs.sales_by_day,
                jobs.stock_cover_days, jobs.repeated_sale_rows, jobs.reused_sale_ids, jobs.sale_quarantine):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_k_is_not_a_global_sort(spark, sf001):
    plan = _plan(jobs.top_products(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_product_rollup_reads_only_needed_sales_columns(spark, sf001):
    plan = _plan(jobs.product_sales(spark, sf001))
    scans = [line for line in plan.splitlines() if "sale_records" in line and "ReadSchema" in line]
    assert scans and all("description" not in s and "channel" not in s for s in scans)


def test_repeated_rows_and_reused_ids_on_built_rows(spark):
    from stockroom.operators.audit import repeated_sale_rows, reused_sale_ids

    rows = [
        (1, 10, None, 1.0), (1, 10, None, 1.0), (1, 10, None, 1.0),
        (2, 20, "a", float("nan")), (2, 20, "a", float("nan")),
        (3, 30, "b", -0.0), (3, 30, "b", 0.0),
        (4, 40, "c", 2.0), (4, 41, "c", 2.0), (4, 41, "c", 2.0),
        (5, 50, None, None), (6, None, None, None),
    ]
    df = spark.createDataFrame(rows, "sale_id long, product_id long, sale_date string, price double")
    copies = sorted((r["sale_id"], r["n_copies"]) for r in repeated_sale_rows(df).collect())
    assert copies == [(1, 3), (2, 2), (3, 2), (4, 2)]
    reused = sorted(tuple(r) for r in reused_sale_ids(df).collect())
    assert reused == [(4, 3, 2)]


def test_daily_job_profiles_inputs_while_writing(spark, scratch):
    run = D.run_daily(clean_inputs(spark), scratch, "2025-01-08")
    assert sorted(tuple(r) for r in run.ingest_profile(spark).collect()) == [
        ("inventory", 3, 3), ("products", 3, 4), ("sales", 3, 6)
    ]


def test_quarantine_flags_match_on_both_join_paths(spark, sf0001):
    from stockroom.operators.audit import sale_flags
    from stockroom.sources.tables import read_inputs

    i = read_inputs(spark, sf0001)
    small = sale_flags(i.sales, i.catalog)
    large = sale_flags(i.sales, i.catalog, max_broadcast_rows=0)
    assert small.count() == i.sales.count()
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
    reasons = {tuple(r["reasons"]) for r in small.select("reasons").collect()}
    assert ("invalid_sale_date",) in reasons and ("unknown_category",) in reasons


def test_grouped_jobs_aggregate_before_shuffling(spark, sf001):
    # A group of identical rows or a hot product collapses to one row per task
    # only when partial aggregation runs before the exchange.
    for job in (jobs.repeated_sale_rows, jobs.reused_sale_ids, jobs.product_sales, jobs.check_categories):
        plan = _plan(job(spark, sf001))
        lines = plan.splitlines()
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert exchanges, job.__name__
        for i in exchanges:
            below = lines[i + 1]
            assert "HashAggregate(" in below and ("partial_" in below or "functions=[]" in below), (
                job.__name__,
                lines[i],
            )


def test_command_line_runs_a_job_and_the_daily_batch(spark, sf0001, scratch):
    from stockroom.__main__ import main

    out = os.path.join(scratch, "categories")
    assert main(["job", "category_sales", "--tables", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.category_sales(spark, sf0001).count()
    # The shop tables carry negative prices, so the gate blocks publishing.
    assert main(["daily", "--tables", sf0001, "--out", os.path.join(scratch, "pub"), "--run-date", "2025-12-31"]) == 1


def test_rerun_stopped_midway_is_not_complete(spark, scratch):
    i = clean_inputs(spark)
    D.run_daily(i, scratch, "2025-01-07")
    with pytest.raises(D.StopRequested):
        D.run_daily(i, scratch, "2025-01-07", on_stage=D.stop_at("merged_written"))
    assert not {r["output"]: r["complete"] for r in D.run_outputs(spark, scratch, "2025-01-07").collect()}["report"]
    D.run_daily(i, scratch, "2025-01-07")
    assert all(r["complete"] for r in D.run_outputs(spark, scratch, "2025-01-07").collect())


def test_csv_without_null_tokens_keeps_every_text(spark, scratch):
    df = spark.createDataFrame([(1, "NA"), (2, ""), (3, None), (4, " null ")], "product_id long, title string")
    CSV.write_csv(df, scratch + "/t")
    assert sorted(CSV.read_csv(spark, scratch + "/t", null_tokens=False).collect()) == sorted(df.collect())


def feed_of(spark, body):
    row = (1, "u", "2025-03-09 02:30:00", 200, "application/json", body)
    df = spark.createDataFrame([row], "fetch_id long, source_url string, fetched_at string, status int, content_type string, body string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def test_every_bad_page_gets_its_reason(spark):
    # Responses made up for the test.
    pages = [(1, 200, '[{"id":\n1}]'), (2, 200, "[]"), (3, 200, "[null]"), (4, 200, None), (5, 404, "[]"), (6, None, "no route"), (7, 200, '[{"id":1}] x')]
    got = with_problems(spark.createDataFrame(pages, "fetch_id long, status int, body string"))
    assert got.columns == ["fetch_id", "status", "body", "problem"]
    unread = "body is not a JSON array of products"
    assert {r["fetch_id"]: r["problem"] for r in got.collect()} == {1: None, 2: None, 3: unread, 4: unread, 5: "HTTP status 404", 6: "not reached: no route", 7: unread}
