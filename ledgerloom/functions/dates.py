"""Timestamp and calendar month expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, lit, substring, year

from ledgerloom.functions.text import extract_trimmed_match

# Inclusive bounds for transaction timestamps. They limit a monthly series to 432 rows.
EARLIEST_DATE = "2000-01-01 00:00:00"
LATEST_DATE = "2035-12-31 00:00:00"

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"


def timestamp_literal(text: str) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(text).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse a 'year-month-day hour:minute:second' timestamp, returning null if invalid."""
    return extract_trimmed_match(text, _TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def in_date_range(moment: Column) -> Column:
    """Check whether a timestamp is in the accepted range (inclusive); false for null."""
    is_in_range = moment.between(
        timestamp_literal(EARLIEST_DATE), timestamp_literal(LATEST_DATE)
    )
    return coalesce(is_in_range, lit(False))


def to_year_month(moment: Column) -> Column:
    """Format a timestamp or date as 'yyyy-MM', which sorts chronologically."""
    return substring(moment.cast("date").cast("string"), 1, 7)


def to_month_index(month: Column) -> Column:
    """Convert a 'yyyy-MM' month to an integer index where consecutive months differ by one."""
    first_day = month.cast("date")
    return year(first_day) * 12 + F.month(first_day)


def next_month(month: Column) -> Column:
    """Return the following month as 'yyyy-MM'."""
    return to_year_month(add_months(month.cast("date"), 1))
