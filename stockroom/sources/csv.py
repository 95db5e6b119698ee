"""Comma-separated files: reading sale exports and writing rollups.

Reading takes every field as text, binds columns by header name, turns the
exporter's null tokens into null and converts known columns by name.  Junk
stays visible as text until the checks have seen it.  Writing keeps text
exactly: leading and trailing spaces, commas and quotes survive a round trip.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.numeric import parse_count, parse_number
from stockroom.functions.text import null_tokens_to_null

# Types of the known sales columns; others stay text.
SALES_TYPES = {"sale_id": "bigint", "product_id": "bigint", "price": "double"}

_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Keep empty and quoted-empty fields as text, so the null-token rule decides.
    "nullValue": "\u0000\u0001no-null-value",
    "emptyValue": "",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


# Stands for a quoted empty field while reading, to tell it from an unquoted one.
_QUOTED_EMPTY = "\u0000\u0001empty"


def _restore_empty(text: Column) -> Column:
    return F.when(text == _QUOTED_EMPTY, "").otherwise(text)


def _convert(column: str, type_name: str):
    text = F.col(f"`{column}`")
    if type_name in ("bigint", "long", "int"):
        return parse_count(text).cast(type_name)
    if type_name == "double":
        return parse_number(text)
    return text.cast(type_name)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
    null_tokens: bool = True,
) -> DataFrame:
    """A headered CSV file as text, null tokens made null, known columns converted by name.

    Numbers are parsed by the shared numeric-text rule, so ``NaN`` and junk
    become null rather than failing the read.  ``multi_line`` allows quoted
    line breaks inside fields; it makes each file a single task, so leave it
    off for large exports whose fields hold no line breaks.  Without
    ``null_tokens``, as for files that :func:`write_csv` made, only an unquoted
    empty field is null, and texts such as ``NA`` stay.
    """
    types = SALES_TYPES if types is None else types
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if null_tokens:
        raw, clean = reader.csv(path), null_tokens_to_null
    else:
        raw = reader.option("nullValue", "").option("emptyValue", _QUOTED_EMPTY).csv(path)
        clean = _restore_empty
    cleaned = raw.select([clean(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    return cleaned.select([_convert(c, types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in cleaned.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a table as headered CSV, replacing the folder.

    ``single_file`` gathers the rows into one file in their current order,
    for small rollups meant for people; large tables should pass False.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
