"""Standardizing the product catalog.

Catalog records arrive from an API whose key is ``id`` and whose price is
text.  Conforming gives every catalog the same shape: key ``product_id``, the
four standard columns present, and a numeric price.  Everything here is a
single projection, planned inside the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.numeric import parse_number

# Standard catalog columns and the type each gets when it must be added.
STANDARD_COLUMNS = {"product_id": "bigint", "title": "string", "price": "string", "category": "string"}


def rename_key(catalog: DataFrame, source: str = "id", target: str = "product_id") -> DataFrame:
    """Rename the catalog key ``id`` to ``product_id`` in place.

    A catalog without ``id`` passes unchanged; one holding both names is
    rejected, since renaming would give two columns of one name.
    """
    columns = catalog.columns
    if source not in columns:
        return catalog
    if target in columns:
        raise ValueError(f"catalog has both {source!r} and {target!r}; cannot rename the key")
    return catalog.withColumnRenamed(source, target)


def conform_columns(catalog: DataFrame, standard: dict[str, str] | None = None) -> DataFrame:
    """Append each missing standard column as an all-null column of a concrete type."""
    standard = STANDARD_COLUMNS if standard is None else standard
    missing = {c: F.lit(None).cast(t) for c, t in standard.items() if c not in catalog.columns}
    return catalog.withColumns(missing) if missing else catalog


def parsed_price(catalog: DataFrame, column: str = "price") -> F.Column:
    """The catalog price as a finite double, or null when it is not a number."""
    return parse_number(F.col(column), catalog.schema[column].dataType)


def coerce_numeric(catalog: DataFrame, column: str = "price") -> DataFrame:
    """Replace a text column by the number it denotes, unparseable values becoming null."""
    return catalog.withColumn(column, parsed_price(catalog, column))


def conform_catalog(catalog: DataFrame) -> DataFrame:
    """Key renamed, standard columns present, price parsed to a number or null."""
    return coerce_numeric(conform_columns(rename_key(catalog)))


def price_coercion(catalog: DataFrame, key: str = "id", column: str = "price") -> DataFrame:
    """Raw price text beside the parsed price, one row per catalog row."""
    return catalog.select(
        F.col(key),
        F.col(column).cast("string").alias("price_text"),
        parsed_price(catalog, column).alias("price"),
    )
