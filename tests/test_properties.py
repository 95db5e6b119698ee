"""Laws of the metrics: totals add up, and results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.functions.numeric import amount, line_value, money_sum
from stockroom.plans.enrich import sales_metrics
from stockroom.sources.tables import read_inputs


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return read_inputs(spark, odd)


def test_category_totals_add_up(spark, inputs):
    m = sales_metrics(inputs.sales, inputs.catalog, inputs.inventory)
    by_category = m.category_sales.agg(F.sum(F.col("total_sales").cast("decimal(38,10)"))).first()[0]
    overall = m.merged.agg(amount(money_sum(line_value(F.col("price"), F.col("quantity"))))).first()[0]
    assert abs(float(by_category) - float(overall)) <= 1e-6 * max(1.0, abs(float(overall)))


def test_units_add_up_and_rows_are_kept(spark, inputs):
    m = sales_metrics(inputs.sales, inputs.catalog, inputs.inventory)
    assert m.merged.count() == inputs.sales.count()
    units = m.product_sales.agg(F.sum("total_quantity")).first()[0]
    assert units == m.merged.agg(F.sum("quantity")).first()[0]


@pytest.mark.parametrize("partitions", [1, 13])
def test_results_do_not_depend_on_partitioning(spark, inputs, partitions):
    base = sales_metrics(inputs.sales, inputs.catalog, inputs.inventory)
    shuffled = sales_metrics(
        inputs.sales.repartition(partitions), inputs.catalog.repartition(partitions), inputs.inventory
    )
    for a, b in ((base.category_sales, shuffled.category_sales), (base.product_sales, shuffled.product_sales)):
        assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_sales_order_does_not_change_ranks(spark, inputs):
    base = sales_metrics(inputs.sales, inputs.catalog, inputs.inventory).best_sellers()
    reordered = sales_metrics(
        inputs.sales.orderBy(F.desc("loaded_at")), inputs.catalog, inputs.inventory
    ).best_sellers()
    assert [tuple(r) for r in base.collect()] == [tuple(r) for r in reordered.collect()]
