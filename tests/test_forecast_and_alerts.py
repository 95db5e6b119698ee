"""The sales forecast against what really sold, and stock alerts against counting down row by row."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stockroom.operators.forecast import demand_forecast
from stockroom.operators.metrics import filled_count
from stockroom.operators.replenishment import reliable_day
from stockroom.sources.tables import SALES, read_table
from stockroom.streaming import jobs as SJ

SCHEMA = "product_id long, sale_date string, quantity string, loaded_at timestamp_ntz"
START = dt.datetime(2025, 3, 1)


def test_forecast_is_nearer_to_later_sales_than_the_last_month_or_zero(spark, sf001):
    sales = read_table(spark, sf001, SALES)
    day = reliable_day(sales)
    cutoff = sales.agg(F.max(day)).first()[0] - dt.timedelta(days=28)
    later = sales.where(day > F.lit(cutoff)).groupBy("product_id").agg(F.sum(filled_count(sales, "quantity")).alias("sold"))
    rows = demand_forecast(sales).join(later, "product_id", "left").fillna(0, ["sold"]).collect()
    assert len(rows) >= 1000 and all(0 <= r["forecast_units"] < float("inf") for r in rows)
    error = sum(abs(r["forecast_units"] - r["sold"]) for r in rows)
    assert error < sum(abs(r["recent_units"] - r["sold"]) for r in rows)
    assert error < sum(abs(r["sold"]) for r in rows)


def test_later_arrivals_leave_a_forecast_alone(spark):
    rows = [(p, str((START - dt.timedelta(days=d)).date()), "2", START - dt.timedelta(days=d)) for p in (1, 2) for d in range(0, 200, 5)]
    late = [(1, "2025-02-20", "90", START + dt.timedelta(days=2)), (3, "2025-03-09", "1", START + dt.timedelta(days=9))]
    odd = [(4, "TBD", "1", START), (2, None, "1", START), (5, "2025-02-28", "-3", START)]
    one, other = (sorted(map(tuple, demand_forecast(spark.createDataFrame(r, SCHEMA), START.date()).collect())) for r in (rows + odd, rows + odd + late))
    assert one == other
    assert [r[:2] for r in one] == [(1, 12), (2, 12), (5, -3)] and one[2][2] == 0
    assert demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alerts_equal_counting_down_and_do_not_depend_on_batches(spark, tmp_path):
    rng = random.Random(3)
    stock = [(p, float(rng.randrange(40)), rng.randrange(12), START + dt.timedelta(hours=rng.randrange(90))) for p in range(60)] + [(60, None, None, START)]
    sales = []
    for _ in range(900):
        arrived = START + dt.timedelta(hours=rng.randrange(400))
        sold = str((arrived - dt.timedelta(days=rng.choice([0, 0, 1, 4, -2]))).date())
        sales.append((rng.randrange(63), rng.choice([sold, sold, sold, "TBD"]), rng.choice(["1", "2", "3", "-4", "junk"]), arrived))
    sales += sales[:20]

    expected = []
    for product, units, least, counted in stock:
        left, low, found = int(units or 0), least or 0, None
        if left < low:
            found = (counted, left)
        for moment in sorted({s[3] for s in sales if s[0] == product}):
            for _, day, quantity, _ in (s for s in sales if s[0] == product and s[3] == moment):
                if day != "TBD" and counted.date() < dt.date.fromisoformat(day) <= moment.date():
                    left -= 0 if quantity == "junk" else int(quantity)
            if found is None and left < low:
                found = (moment, left)
        if found:
            expected.append((product, *found, low))

    inventory = spark.createDataFrame(stock, "product_id long, current_stock double, min_stock long, counted_at timestamp_ntz")
    schema = spark.createDataFrame([], SCHEMA).schema
    for parts in (1, 5):
        landing, work = str(tmp_path / f"landing{parts}"), str(tmp_path / f"work{parts}")
        for part in range(parts):  # each part arrives before the stream is started again
            rows = [s for s in sales if (s[3] - START) // dt.timedelta(hours=400 // parts) == part]
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/part={part}")
            alerts = SJ.stock_alerts(spark, landing, schema, inventory, work)
        assert sorted(map(tuple, alerts.collect())) == expected
