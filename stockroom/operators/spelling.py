"""Suggestions for misspelt categories: all known texts within two edits, without comparing all pairs.

Two edits can touch at most two of three parts of a text. So a known text cut into three parts shares
at least one of them, moved by two places at most, with every text within two edits. Both sides
meet on such parts, and only texts that do are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.quality import check_categories, distinct_categories

MOST_EDITS = 2


def _part(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of part ``i`` of a text of the given length."""
    parts = MOST_EDITS + 1
    start = F.floor(length * i / parts).cast("int")
    return start, F.floor(length * (i + 1) / parts).cast("int") - start


def close_texts(typed: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs (typed, known) of single-column tables within two edits, with their distance.

    An edit inserts, deletes or replaces one character; case and white space count.
    """
    typed, known = typed.toDF("typed").distinct(), known.toDF("known").distinct()
    size = F.length("known")
    parts = [F.struct(size.alias("size"), F.lit(i).alias("part"), F.substring("known", start + 1, length).alias("piece")) for i in range(MOST_EDITS + 1) for start, length in [_part(size, i)]]
    cut = known.select("known", F.inline(F.array(*parts)))
    pieces = []
    for longer in range(-MOST_EDITS, MOST_EDITS + 1):
        size = F.length("typed") + longer
        for i in range(MOST_EDITS + 1):
            start, length = _part(size, i)
            for moved in range(-MOST_EDITS, MOST_EDITS + 1):
                at = start + moved
                fits = (size >= 0) & (at >= 0) & (at + length <= F.length("typed"))
                pieces.append(F.when(fits, F.struct(size.alias("size"), F.lit(i).alias("part"), F.substring("typed", at + 1, length).alias("piece"))))
    offered = typed.select("typed", F.explode(F.array_distinct(F.array_compact(F.array(*pieces)))).alias("p")).select("typed", "p.*")
    pairs = offered.join(cut, ["size", "part", "piece"]).select("typed", "known").distinct()
    return pairs.withColumn("distance", F.levenshtein("typed", "known")).where(F.col("distance") <= MOST_EDITS)


def category_repair(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog categories that each unknown category on sales may stand for.

    Every category within two edits is listed; one without any has a single row without a suggestion.
    """
    unknown = check_categories(sales, catalog)
    found = close_texts(unknown.select("category"), distinct_categories(catalog))
    found = found.select(F.col("typed").alias("category"), F.col("known").alias("suggestion"), "distance")
    return unknown.join(found, "category", "left").select("category", "suggestion", "distance", "n_sales")
