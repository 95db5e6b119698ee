"""Text conventions shared by the CSV reader and the checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing" in the comma-separated exports this library
# reads; they are the defaults of the pandas CSV reader that produced the
# original files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_null_token(text: Column) -> Column:
    """True when the text is exactly one of the null tokens."""
    return text.isin(*NULL_TOKENS)


def null_tokens_to_null(text: Column) -> Column:
    """The text, or null when it is a null token."""
    return F.when(~is_null_token(text), text)
