"""Product keys: strict casting and uniqueness of the lookup tables.

Sales and stock rows are joined to the catalog by ``product_id``.  A null or
non-integer key would silently drop a row from every per-product total, and a
key repeated in the catalog or the inventory would multiply sale rows in the
join.  Both are therefore errors that stop a run.  The checks are plain
aggregates: a null count over one column, and a grouped count per key whose
partial aggregation keeps the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


class ProductKeyError(Exception):
    """Base of the key errors; carries the offending source and count."""


class BadKeyError(ProductKeyError):
    """Some rows carry a null or non-integer product key."""
    def __init__(self, source: str, n_bad: int, key: str = "product_id"):
        self.source, self.n_bad, self.key = source, n_bad, key
        super().__init__(f"{source}: {n_bad} rows with a null or non-integer {key}")


class RepeatedKeyError(ProductKeyError):
    """A lookup table repeats a key, so a join would multiply sale rows."""
    def __init__(self, source: str, n_keys: int, key: str = "product_id"):
        self.source, self.n_keys, self.key = source, n_keys, key
        super().__init__(f"{source}: {n_keys} values of {key} occur more than once; the lookup join needs unique keys")


def key_as_long(value: Column, data_type: DataType) -> Column:
    """The key as a 64-bit integer; fractions truncate, anything else is null.

    Integer text is read exactly.  Non-numeric text, NaN, infinities and
    values outside the 64-bit range give null.
    """
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    from stockroom.functions.numeric import parse_count

    return parse_count(value, data_type)


def bad_key_rows(df: DataFrame, key: str = "product_id") -> Column:
    """A predicate true on rows whose key is null or cannot be a 64-bit integer."""
    return key_as_long(F.col(key), df.schema[key].dataType).isNull()


def count_bad_keys(df: DataFrame, key: str = "product_id") -> DataFrame:
    """One row with the number of rows whose key is null or not an integer."""
    return df.agg(F.count_if(bad_key_rows(df, key)).alias("n_bad"))


def cast_key(df: DataFrame, key: str = "product_id") -> DataFrame:
    """The key column cast to bigint in place, without checking."""
    return df.withColumn(key, key_as_long(F.col(key), df.schema[key].dataType))


def strict_key_cast(df: DataFrame, source: str, key: str = "product_id") -> DataFrame:
    """Cast the key to bigint, failing when any key is null or not an integer.

    Runs one aggregate over the key column as its own action, so the error
    names the source and the number of bad keys.
    """
    if key not in df.columns:
        raise KeyError(f"{source} needs a column {key!r}")
    n_bad = count_bad_keys(df, key).first()["n_bad"]
    if n_bad:
        raise BadKeyError(source, n_bad, key)
    return cast_key(df, key)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with their number of rows.

    Keys are compared as the integers that the lookup joins use.
    """
    return (
        df.groupBy(key_as_long(F.col(key), df.schema[key].dataType).alias("product_id"))
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def catalog_key(catalog: DataFrame) -> str:
    """The key column of a catalog, before or after renaming."""
    if "id" in catalog.columns:
        return "id"
    if "product_id" in catalog.columns:
        return "product_id"
    raise KeyError("catalog needs a key column 'id' or 'product_id'")


def many_to_one_violations(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Keys repeated in the catalog or in the inventory, sold or not.

    An empty result means both lookup joins are many-to-one.
    """
    parts = [
        repeated_keys(catalog, catalog_key(catalog)).select(F.lit("catalog").alias("source"), "*"),
        repeated_keys(inventory, "product_id").select(F.lit("inventory").alias("source"), "*"),
    ]
    return parts[0].unionByName(parts[1]).select(
        "source", F.col("product_id").cast("long").alias("product_id"), "n_rows"
    )


def dimension_stats(df: DataFrame, key: str, measure: bool = False) -> DataFrame:
    """One row for a lookup table: ``bad`` keys, ``repeated`` keys and measured ``bytes``.

    The table is grouped once by its key as an integer, as the joins use it;
    ``bad`` counts rows whose key is null or not an integer, ``repeated``
    counts such integers occurring more than once, and ``bytes`` sums the bytes of all
    values when ``measure`` is set (else 0).
    """
    from stockroom.operators.joins import row_bytes

    size = F.sum(row_bytes(df)) if measure else F.lit(0).cast("long")
    per_key = df.groupBy(key_as_long(F.col(key), df.schema[key].dataType).alias("_k")).agg(F.count("*").alias("_n"), size.alias("_b"))
    bad = F.col("_k").isNull()
    return per_key.agg(
        F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).cast("long").alias("bad"),
        F.count_if((F.col("_n") > 1) & ~bad).cast("long").alias("repeated"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("bytes"),
    )


def _rules(stats: DataFrame, names: dict) -> DataFrame:
    pairs = [F.struct(F.lit(rule).alias("rule"), F.col(col).alias("n")) for rule, col in names.items()]
    return stats.select(F.inline(F.array(*pairs)))


def key_violation_counts(
    sales: DataFrame | None, catalog: DataFrame, inventory: DataFrame, measure: bool = False
) -> DataFrame:
    """Counts behind every key rule, as one small table of ``(rule, n)`` rows.

    ``bad_sales_key`` and ``bad_inventory_key`` count rows; the two repeated
    rules count distinct keys.  Each lookup table is grouped once; with
    ``measure`` the same pass gives ``catalog_bytes`` and ``inventory_bytes``.
    Without sales the sales rule is left out.
    """
    cat = _rules(
        dimension_stats(catalog, catalog_key(catalog), measure),
        {"repeated_catalog_key": "repeated", "catalog_bytes": "bytes"},
    )
    inv = _rules(
        dimension_stats(inventory, "product_id", measure),
        {"bad_inventory_key": "bad", "repeated_inventory_key": "repeated", "inventory_bytes": "bytes"},
    )
    out = cat.unionByName(inv)
    if sales is not None:
        out = out.unionByName(count_bad_keys(sales).select(F.lit("bad_sales_key").alias("rule"), F.col("n_bad").alias("n")))
    return out


def validate_lookup_inputs(
    sales: DataFrame | None, catalog: DataFrame, inventory: DataFrame, measure: bool = False
) -> dict:
    """Fail on null or non-integer sales or inventory keys, or repeated lookup keys.

    All rules run in one action that returns a few numbers.  Pass
    ``sales=None`` to check only the lookup tables, as for a stream of sales.
    With ``measure`` the same action measures the lookup tables' bytes.
    Returns every number by rule name.
    """
    for name, frame in (("sales", sales), ("inventory", inventory)):
        if frame is not None and "product_id" not in frame.columns:
            raise KeyError(f"{name} needs a column 'product_id'")
    counts = {r["rule"]: r["n"] for r in key_violation_counts(sales, catalog, inventory, measure).collect()}
    if counts.get("bad_sales_key"):
        raise BadKeyError("sales", counts["bad_sales_key"])
    if counts["bad_inventory_key"]:
        raise BadKeyError("inventory", counts["bad_inventory_key"])
    if counts["repeated_catalog_key"]:
        raise RepeatedKeyError("catalog", counts["repeated_catalog_key"])
    if counts["repeated_inventory_key"]:
        raise RepeatedKeyError("inventory", counts["repeated_inventory_key"])
    return counts


def catalog_stock_mismatch(catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Product ids present in exactly one of catalog and inventory."""
    c = catalog.select(F.col(catalog_key(catalog)).cast("long").alias("product_id")).distinct()
    s = inventory.select(F.col("product_id").cast("long").alias("product_id")).distinct()
    both = c.withColumn("in_catalog", F.lit(True)).join(
        s.withColumn("in_stock", F.lit(True)), "product_id", "full_outer"
    )
    return both.select(
        "product_id",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("in_stock", F.lit(False)).alias("in_stock"),
    ).filter(F.col("in_catalog") != F.col("in_stock"))
