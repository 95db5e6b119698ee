"""Lookup joins that attach catalog and stock columns to sale rows.

Each is a left equi-join on ``product_id`` from the sales (the fact) to a
dimension holding one row per key, so the output has exactly one row per sale
row.  Clashing column names take suffixes: ``_x`` for
the sales side and ``_y`` for the catalog, and ``_inv`` for the inventory.

Scale: a dimension is broadcast only after an aggregate has measured its
size (the bytes of every value), when that size is under a limit; the fact
side is then joined where it lies, without a shuffle.  Larger dimensions are
joined by shuffle.  Sales are skewed toward a few popular products (one
product may carry a third of all rows), so for a shuffle join the hot keys are
found from a sample and salted: their sale rows are spread over several
buckets and only their dimension rows are copied once per bucket, so no task
receives a whole hot key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

SALT = "_lookup_salt"
# Largest measured size of a dimension that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def _value_bytes(column: Column, data_type) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.coalesce(F.octet_length(F.to_json(column)), F.lit(0))
    if isinstance(data_type, (BooleanType, ByteType)):
        return F.lit(1)
    if isinstance(data_type, ShortType):
        return F.lit(2)
    if isinstance(data_type, (IntegerType, FloatType, DateType)):
        return F.lit(4)
    if isinstance(data_type, DecimalType):
        return F.lit(16)
    return F.lit(8)


def row_bytes(df: DataFrame) -> Column:
    """The bytes of one row's values plus a small per-row overhead."""
    total = F.lit(16)
    for field in df.schema.fields:
        total = total + _value_bytes(F.col(f"`{field.name}`"), field.dataType)
    return total.cast("long")


def measured_bytes(df: DataFrame) -> DataFrame:
    """One row with the total bytes of a table's values."""
    return df.agg(F.coalesce(F.sum(row_bytes(df)), F.lit(0)).alias("bytes"))


def broadcast_if_small(dim: DataFrame, size_bytes: int | None, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame | None:
    """The dimension marked for broadcast when its measured size is under the limit, else None."""
    if size_bytes is not None and size_bytes <= limit:
        return F.broadcast(dim)
    return None


def _shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def find_hot_keys(
    fact: DataFrame,
    key: str = "product_id",
    min_share: float | None = None,
    sample_fraction: float = 0.01,
    seed: int = 7,
) -> dict:
    """Keys holding at least ``min_share`` of the fact rows, with a bucket count each.

    By default that is half of what one shuffle partition holds on average.

    A key's bucket count spreads its rows over about as many tasks as its share
    of the data would fill.  Only a sample of the key column is read and at
    most ``1 / min_share + 1`` rows return to the driver.
    """
    partitions = _shuffle_partitions(fact)
    min_share = min_share or 0.5 / partitions
    sample = fact.select(F.col(key).alias("k")).sample(False, sample_fraction, seed)
    rows = (
        sample.rollup("k")
        .agg(F.count("*").alias("n"), F.grouping("k").alias("is_total"))
        .orderBy(F.desc("n"))
        .limit(math.ceil(1 / min_share) + 1)
        .collect()
    )
    total = next((r["n"] for r in rows if r["is_total"] == 1), 0)
    if not total:
        return {}
    hot = {}
    for r in rows:
        if r["is_total"] == 0 and r["k"] is not None and r["n"] >= max(2, min_share * total):
            share = r["n"] / total
            hot[r["k"]] = max(2, math.ceil(share * partitions))
    return hot


def _bucket_counts(df: DataFrame, key: str, hot: Mapping) -> DataFrame:
    """The hot keys as a small table for broadcasting, so that a row costs one look-up however many there are."""
    kind = df.schema[key].dataType.simpleString()
    return F.broadcast(df.sparkSession.createDataFrame(list(hot.items()), f"_hot_key {kind}, _buckets int"))


def salt_rows(fact: DataFrame, hot: Mapping, key: str = "product_id") -> DataFrame:
    """The fact rows with a bucket number that spreads hot keys.

    Lookup joins that follow keep the column, and thereby where the rows lie, so that only the first one
    shuffles them. Drop it after the last.
    """
    salted = fact.withColumn("_row", F.xxhash64(*fact.columns)).join(_bucket_counts(fact, key, hot), F.col(key) == F.col("_hot_key"), "left")
    return salted.withColumn(SALT, F.pmod("_row", F.coalesce("_buckets", F.lit(1))).cast("int")).drop("_row", "_hot_key", "_buckets")


def _copied_to_buckets(dim: DataFrame, hot: Mapping, key: str) -> DataFrame:
    """The dimension with the rows of hot keys once for each of their buckets."""
    dim = dim.join(_bucket_counts(dim, key, hot), F.col(key) == F.col("_hot_key"), "left")
    buckets = F.sequence(F.lit(0), F.coalesce("_buckets", F.lit(1)) - 1)
    return dim.withColumn(SALT, F.explode(buckets)).drop("_hot_key", "_buckets")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "product_id",
    suffixes: tuple[str, str] = ("_x", "_y"),
    hot_keys: Mapping | None = None,
) -> DataFrame:
    """Left join to a dimension with one row per key, suffixing clashing names.

    Output columns: the left columns, then the right columns except the key.
    ``hot_keys`` maps skewed key values to a bucket count (see
    :func:`find_hot_keys`); the result is the same with or without it. Rows that
    :func:`salt_rows` has spread already stay where they are.
    """
    clashes = {c for c in left.columns if c != key and c in right.columns}
    left_names = [(c, c + suffixes[0] if c in clashes else c) for c in left.columns]
    right_names = [(c, c + suffixes[1] if c in clashes else c) for c in right.columns if c != key]
    out_names = [n for _, n in left_names] + [n for _, n in right_names]
    if len(set(out_names)) != len(out_names):
        raise ValueError(f"join would give repeated column names: {out_names}")
    lhs = left.select([F.col(f"`{c}`").alias(n) for c, n in left_names])
    rhs = right.select([F.col(f"`{key}`")] + [F.col(f"`{c}`").alias(n) for c, n in right_names])
    if hot_keys:
        lhs = lhs if SALT in lhs.columns else salt_rows(lhs, hot_keys, key)
        joined = lhs.join(_copied_to_buckets(rhs, hot_keys, key), [key, SALT], "left")
    else:
        joined = lhs.join(rhs, [key], "left")
    return joined.select([F.col(f"`{n}`") for n in out_names])


def join_products(sales: DataFrame, catalog: DataFrame, hot_keys: Mapping | None = None) -> DataFrame:
    """Catalog columns added to each sale; clashes become ``_x`` (sales) and ``_y`` (catalog)."""
    return lookup_join(sales, catalog, "product_id", ("_x", "_y"), hot_keys)


def join_inventory(enriched: DataFrame, inventory: DataFrame, hot_keys: Mapping | None = None) -> DataFrame:
    """Stock columns added to each enriched sale; clashing inventory names take ``_inv``."""
    return lookup_join(enriched, inventory, "product_id", ("", "_inv"), hot_keys)


def category_lookup(sales: DataFrame, catalog: DataFrame, key: str = "id") -> DataFrame:
    """The catalog's category for sales that carry none, for the category check.

    When sales already have a ``category`` column they are returned as they
    are.  No cardinality check applies: a repeated catalog key repeats sales.
    The lookup is broadcast when measured to be small; otherwise hot keys are salted.
    """
    if "category" in sales.columns:
        return sales
    return measured_lookup(sales, catalog.select(F.col(key).alias("product_id"), "category"))


def measured_lookup(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of sales to a lookup table, broadcast when measured to be small, else with hot keys salted."""
    narrow = broadcast_if_small(lookup, measured_bytes(lookup).first()["bytes"])
    if narrow is not None:
        return lookup_join(sales, narrow)
    return lookup_join(sales, lookup, hot_keys=find_hot_keys(sales))
