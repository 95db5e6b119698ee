"""A daily run that sets bad input rows apart instead of stopping at them.

Sales that fail the date or category check are left out. A catalog row with an impossible price, or a
stock row with an impossible count, stays with that value made null. Every flagged row is also kept
as it came, with its reasons, under ``set_apart_<table>`` of the run date. Problems that no single row
causes, such as repeated keys, still stop the run at the gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.audit import sale_flags
from stockroom.operators.quality import price_reason, stock_reasons
from stockroom.plans.daily_job import DailyRun, daily_sales_job
from stockroom.sources.sinks import write_snapshot
from stockroom.sources.tables import ShopInputs


def price_reasons(catalog: DataFrame) -> Column:
    """Array of what is wrong with a catalog price; empty for a good one."""
    reason = price_reason(F.col("price"), catalog.schema["price"].dataType)
    return F.filter(F.array(reason), lambda r: r.isNotNull())


def set_apart(inputs: ShopInputs, root: str, run_date: str) -> ShopInputs:
    """Write flagged rows of all three inputs apart and return what remains to be published."""
    sales = sale_flags(inputs.sales, inputs.catalog)
    write_snapshot(sales.where("not ok").drop("ok"), root, "set_apart_sales", run_date)
    prices, counts = price_reasons(inputs.catalog), stock_reasons(F.col("current_stock"), inputs.inventory.schema["current_stock"].dataType)
    kept = []
    for name, table, column, reasons in (("products", inputs.catalog, "price", prices), ("inventory", inputs.inventory, "current_stock", counts)):
        write_snapshot(table.withColumn("reasons", reasons).where(F.size("reasons") > 0), root, f"set_apart_{name}", run_date)
        kept.append(table.withColumn(column, F.when(F.size(reasons) == 0, F.col(column))))
    return ShopInputs(catalog=kept[0], sales=sales.where("ok").select(inputs.sales.columns), inventory=kept[1])


def publish_without_flagged(inputs: ShopInputs, root: str, run_date: str, **options) -> DailyRun:
    """Run the daily batch on what the row checks leave; raises QualityGateError on anything else.

    Flags come from the raw snapshots, which keep the unchanged inputs. Without flagged rows the published
    outputs are those of the plain daily run.
    """
    return daily_sales_job(inputs, root, run_date, repair=lambda raw: set_apart(raw, root, run_date), **options)
