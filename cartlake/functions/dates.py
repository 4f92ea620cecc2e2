"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    dayofmonth,
    expr,
    floor,
    least,
    lit,
    month,
    quarter,
    substring,
    trunc,
    weekday,
    year,
)

from cartlake.functions.values import ColumnOrName, column

UNDATED = "undated"


def time_literal(text: str) -> Column:
    """Return ``text`` as a ``timestamp_ntz`` literal; a date without a time means midnight."""
    return lit(text).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_of(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYY-MM``, or return ``undated`` for null."""
    return coalesce(substring(date_of(timestamp).cast("string"), 1, 7), lit(UNDATED))


def calendar_fields(date: ColumnOrName) -> dict[str, Column]:
    """Return the year, month, day and quarter of a date, keyed by column name."""
    extractors = {"year": year, "month": month, "day": dayofmonth, "quarter": quarter}
    return {name: extract(date).cast("long") for name, extract in extractors.items()}


def iso_weekday(date: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(date) + 1).cast("long")


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return iso_weekday(date) >= 6


def weekday_ordinal(date: ColumnOrName) -> Column:
    """Return a running weekday (Mon-Fri) index; subtract two to count the weekdays between them."""
    days_since_epoch_monday = datediff(date, lit("1970-01-05").cast("date"))
    return floor(days_since_epoch_monday / 7) * 5 + least(iso_weekday(date), lit(5))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return calendar days from ``start`` to ``end``, so 23:50 to 00:10 is 1. May be negative."""
    return datediff(date_of(end), date_of(start)).cast("long")


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, including fractions."""
    return _exact_seconds(start, end).cast("double")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours between two ``timestamp_ntz`` values, including fractions."""
    return seconds_between(start, end) / 3600


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since the Unix epoch, as an exact decimal."""
    return _exact_seconds(time_literal("1970-01-01"), timestamp)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return (epoch_seconds(timestamp) * 1_000_000).cast("long")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of ``epoch_micros``."""
    return time_literal("1970-01-01") + expr("INTERVAL 1 MICROSECOND") * column(micros)
