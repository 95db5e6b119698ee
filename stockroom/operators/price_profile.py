"""Paid prices against list prices: a mergeable profile per category and day, and outliers by quartiles.

The profile holds a quantile sketch for each catalog category and day of sale. Sketches of any range
of days merge without reading sales again, and merging keeps their error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import sale_day
from stockroom.operators.conform import conform_catalog
from stockroom.operators.joins import measured_lookup
from stockroom.session import cut_lineage

#: Accuracy of the sketches: ranks are off by about a quarter of a percent.
SKETCH_SIZE = 2000

WHISKER = 1.5

#: Bits of the filter that finds sales which may be outlying; it takes 32 MiB at most.
FILTER_BITS = 1 << 28


def price_ratios(sales: DataFrame, catalog: DataFrame, date_formats: Sequence[str] | None = None) -> DataFrame:
    """Sales that can be compared, with ``list_category``, ``day`` and ``ratio`` of paid to list price.

    A sale needs a valid date, a finite price of its own and a list price above zero.
    """
    day = sale_day(F.col("sale_date"), sales.schema["sale_date"].dataType, date_formats)
    finite = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") < float("inf"))
    dated = sales.where(finite).withColumn("day", day).where("day is not null")
    lookup = conform_catalog(catalog).where("price > 0").select("product_id", F.col("category").alias("list_category"), F.col("price").alias("list_price"))
    listed = measured_lookup(dated, lookup).where("list_price is not null")
    return listed.withColumn("ratio", F.col("price") / F.col("list_price")).drop("list_price")


def price_profile(ratios: DataFrame) -> DataFrame:
    """Compared sales and a sketch of their ratios per category and day."""
    return ratios.groupBy(F.col("list_category").alias("category"), "day").agg(
        F.count("*").alias("n_compared"), F.kll_sketch_agg_double("ratio", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def in_days(first_day: str | None, last_day: str | None) -> Column:
    """Whether ``day`` lies in a range of days; None leaves a side open."""
    after = F.lit(True) if first_day is None else F.col("day") >= F.lit(first_day).cast("date")
    return after if last_day is None else after & (F.col("day") <= F.lit(last_day).cast("date"))


def quartiles(profile: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Quartiles of each category over a range of days, from the stored profile alone.

    Merging sketches draws random numbers, so the few rows are fixed before anyone reads them twice.
    """
    merged = profile.where(in_days(first_day, last_day)).groupBy("category").agg(
        F.sum("n_compared").alias("n_compared"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in (0.25, 0.75)]
    return cut_lineage(merged.select("category", "n_compared", at[0].alias("low_quartile"), at[1].alias("high_quartile")))


def outlying(ratios: DataFrame, limits: DataFrame) -> DataFrame:
    """The sales whose ratio lies further outside their category's quartiles than one and a half times the spread."""
    spread = F.col("high_quartile") - F.col("low_quartile")
    bounds = limits.select(F.col("category").alias("_category"), (F.col("low_quartile") - WHISKER * spread).alias("_low"), (F.col("high_quartile") + WHISKER * spread).alias("_high"))
    known = ratios.join(bounds, F.col("list_category").eqNullSafe(F.col("_category")))
    return known.where("ratio < _low or ratio > _high").drop("_category", "_low", "_high")


def _place(columns: Sequence[str]) -> Column:
    """The bit that stands for a row's product and price in the filter."""
    return F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))


def maybe_outlying(sales: DataFrame, found: DataFrame) -> DataFrame:
    """The sales whose product and price may be among those ``found``: all that are, and few others.

    The filter is a table of bitmaps of fixed size, so whole sale rows are sifted where they lie and only
    the few that pass travel to the catalog.
    """
    place = _place(["product_id", "price"])
    bitmaps = found.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
    bitmaps = bitmaps.groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    placed = sales.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_bit", bit)
    hit = placed.join(F.broadcast(bitmaps), "_bucket").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return hit.select(*sales.columns)
