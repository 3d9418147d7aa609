"""Date helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from 'YYYY-MM-DD' text, a date, or a column."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def as_timestamp_ntz(value) -> Column:
    """A timestamp-without-zone literal from text, a datetime, or a column."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def year_diff(start: Column, end: Column) -> Column:
    """Number of calendar-year boundaries between two dates (31 Dec to 1 Jan is 1)."""
    return (F.year(end) - F.year(start)).cast("int")
