"""Validation of sale dates written as text.

Sale dates come from many systems, so the accepted forms are explicit rather
than guessed from the first value: by default a four-digit year from 0001 to
9999, then month and day of one or two digits joined by ``-`` (``yyyy-M-d``),
optionally followed by ``T`` or a space and ``HH:mm:ss`` with an optional
fraction.  The day must exist in the calendar.  No white space may surround
the value.  The rule depends on nothing but the value itself, so it gives the
same answer on any partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

DEFAULT_DATE_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?)?\z"
)


def _default_day(text: Column) -> Column:
    # The pattern fixes the layout and the time; the cast reads the date before it and checks the calendar.
    # Queries repeat this expression in filters, so it is kept short enough for the JVM to compile.
    # Seconds so close to 60 that they round to it are not valid.
    second_ok = ~text.contains(":") | (F.substring_index(text, ":", -1).try_cast("double") < 60)
    return F.when(text.rlike(DEFAULT_DATE_PATTERN) & second_ok, text.try_cast("date"))


def sale_day(value: Column, data_type: DataType = StringType(), formats: Sequence[str] | None = None) -> Column:
    """The calendar day a sale date denotes, or null when it is not a valid date.

    ``formats`` replaces the default rule with Spark datetime patterns tried in
    order, for feeds that write dates differently.  Columns already typed as
    dates or timestamps only need their null test.
    """
    if isinstance(data_type, DateType):
        return value
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return value.cast("date")
    if not isinstance(data_type, StringType):
        raise TypeError(f"cannot read dates from a column of type {data_type.simpleString()}")
    if formats:
        return F.coalesce(*[F.try_to_timestamp(value, F.lit(f)) for f in formats]).cast("date")
    return _default_day(value)
