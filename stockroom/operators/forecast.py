"""Expected sales of each product, learned from how earlier expectations turned out.

A product's pace is its units per period over half a year. How much of that pace really sells in the
next period differs between slow and popular products, so it is measured: the pace of one period ago
is compared with the sales since, per class of similar pace. The median ratio keeps rare large orders
from inflating the forecast of slow products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.metrics import filled_count
from stockroom.operators.replenishment import reliable_day
from stockroom.session import cut_lineage

#: Periods of history that a pace is taken from.
PERIODS = 6


def _pace_class(pace: Column) -> Column:
    """Half powers of two: at most a few hundred classes, whatever the data."""
    return F.round(2 * F.log2(pace)).cast("int")


def demand_forecast(sales: DataFrame, cutoff: dt.date | None = None, days: int = 28) -> DataFrame:
    """Units of each product expected in the ``days`` after the cutoff day, by default ``days`` before the latest sale.

    Only rows that had arrived by the cutoff count. ``recent_units`` are those of the last ``days`` up to it.
    """
    dated = sales.select("product_id", reliable_day(sales).alias("day"), F.col("loaded_at").cast("date").alias("arrived"), filled_count(sales, "quantity").alias("units"))
    if cutoff is None:
        latest = dated.agg(F.max("day")).first()[0]
        cutoff = latest and latest - dt.timedelta(days=days)
    end = F.lit(cutoff).cast("date")
    before = F.date_sub(end, days)

    def units(last: Column, periods: int) -> Column:
        inside = (F.col("arrived") <= last) & (F.col("day") > F.date_sub(last, days * periods))
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0))

    products = dated.where(F.col("day").isNotNull() & (F.col("arrived") <= end)).groupBy("product_id").agg(
        units(end, 1).alias("recent_units"),
        (units(end, PERIODS) / PERIODS).alias("pace"),
        (units(before, PERIODS) / PERIODS).alias("earlier_pace"),
    )
    products = cut_lineage(products)
    ratio = F.percentile_approx(F.col("recent_units") / F.col("earlier_pace"), 0.5)
    learned = products.where("earlier_pace > 0").groupBy(_pace_class(F.col("earlier_pace")).alias("class")).agg(ratio.alias("ratio"))
    pace = F.when(F.col("pace") > 0, F.col("pace"))
    forecast = F.greatest(F.lit(0.0), F.coalesce(pace * F.coalesce("ratio", F.lit(1.0)), F.lit(0.0)))
    known = products.withColumn("class", _pace_class(pace)).join(F.broadcast(learned), "class", "left")
    return known.select("product_id", F.col("recent_units").cast("long").alias("recent_units"), forecast.alias("forecast_units"))
