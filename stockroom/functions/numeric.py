"""Lenient number parsing as column expressions.

Sales, stock and catalog feeds carry numbers as text typed by people or
exported by other systems ("12", " 3.0", "2.7", "abc", "NA", "12,50").  These
helpers turn such values into numbers with one shared rule, entirely inside
Spark's generated code: no Python runs per row.

Numeric text is, after trimming leading and trailing white space, an optional
sign, digits with an optional fraction (or a fraction alone), and an optional
exponent.  Anything else -- empty text, ``NaN``, ``Infinity``, ``12,50``,
``n/a``, or suffixed forms such as ``1d`` -- is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, NumericType, StringType

# Optional sign, digits with optional fraction or a bare fraction, optional exponent.
NUMBER_BODY = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMERIC_TEXT = r"^\s*(" + NUMBER_BODY + r")\s*$"
# The whole part of numbers written without an exponent.
WHOLE_PART = r"^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$"
# How most numbers are written: digits, perhaps with a fraction, and nothing around them.
PLAIN_NUMBER = r"^[0-9]{1,15}(?:\.[0-9]{1,15})?\z"

# Prices and units that are summed exactly. Their products fit a decimal without
# rounding, and leave room for the sum of 10**11 of the largest.
EXACT_PRICE = "decimal(17,10)"
EXACT_UNITS = "decimal(9,0)"


def _finite(value: Column) -> Column:
    """Null out NaN and the infinities of a double expression."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)  # NaN counts as larger than infinity


def numeric_text(text: Column) -> Column:
    """The trimmed numeric text of a string column, or null when it is not numeric."""
    body = F.regexp_extract(text, NUMERIC_TEXT, 1)
    return F.when(body != F.lit(""), body)


def parse_number(value: Column, data_type: DataType = StringType()) -> Column:
    """The double a value denotes, or null.

    Text must be numeric text; numbers keep their value.  NaN and the
    infinities become null, so the result is always finite or null.
    """
    if isinstance(data_type, StringType):
        # Plain numbers need no search for the part to convert, which takes longer than the conversion.
        other = _finite(F.regexp_extract(value, NUMERIC_TEXT, 1).try_cast("double"))
        return F.when(value.rlike(PLAIN_NUMBER), value.try_cast("double")).otherwise(other)
    if isinstance(data_type, NumericType):
        return _finite(value.cast("double"))
    raise TypeError(f"cannot read numbers from a column of type {data_type.simpleString()}")


def parse_count(value: Column, data_type: DataType = StringType()) -> Column:
    """Whole units from a value, truncated toward zero; null when not a number.

    Text without an exponent gives the digits before its point, exact even
    beyond 2**53; other numeric text goes through double.  Values outside the 64-bit range
    give null.
    """
    if isinstance(data_type, IntegralType):
        return value.cast("long")
    if isinstance(data_type, StringType):
        # Text that an integer prints as needs no pattern.
        plain = value.try_cast("long")
        as_long = F.regexp_extract(value, WHOLE_PART, 1).try_cast("long")
        return F.coalesce(F.when(plain.cast("string") == value, plain), as_long, parse_number(value, data_type).try_cast("long"))
    if isinstance(data_type, (FractionalType, NumericType)):
        return parse_number(value, data_type).try_cast("long")
    raise TypeError(f"cannot read counts from a column of type {data_type.simpleString()}")


def fill_count(value: Column, data_type: DataType = StringType()) -> Column:
    """Whole units, with null, NaN and junk becoming 0."""
    return F.coalesce(parse_count(value, data_type), F.lit(0).cast("long"))


def fill_number(value: Column, data_type: DataType = StringType()) -> Column:
    """A finite double, with null, NaN and junk becoming 0.0."""
    return F.coalesce(parse_number(value, data_type), F.lit(0.0))


def exact_price(price: Column) -> Column:
    """An ordinary price (under 10**7 with at most ten decimals) as a decimal, else null."""
    exact = price.try_cast(EXACT_PRICE)
    return F.when(exact.cast("double") == price, exact)


def line_value(price: Column, quantity: Column, exact: Column | None = None) -> Column:
    """price * quantity of one sale line, for :func:`money_sum`.

    Ordinary lines (a price under 10**7 with at most ten decimals, under 10**9 units) have their
    exact value in the field ``exact``. All others have it as a double in ``rest``, so that no
    finite price overflows or is rounded to a fixed number of decimals. ``exact`` is the price's
    :func:`exact_price` where a column holds it already.
    """
    exact, units = exact_price(price) if exact is None else exact, quantity.try_cast(EXACT_UNITS)
    ordinary = exact.isNotNull() & units.isNotNull()
    return F.struct(
        F.when(ordinary, exact * units).alias("exact"),
        F.when(ordinary, F.lit(0.0)).otherwise(price * quantity).alias("rest"),
    )


def money(price: Column, exact: Column | None = None) -> Column:
    """A finite price as the value of one unit, for :func:`money_sum`."""
    return line_value(price, F.lit(1), exact)


def money_sum(value: Column) -> Column:
    """Sum of line values, or of such sums.

    The exact part does not depend on partitioning or arrival order; :func:`amount` rounds it once.
    """
    return F.struct(F.sum(value["exact"]).alias("exact"), F.sum(value["rest"]).alias("rest"))


def amount(total: Column) -> Column:
    """A money sum as a double."""
    return F.coalesce(total["exact"].cast("double"), F.lit(0.0)) + total["rest"]
