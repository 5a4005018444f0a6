"""Column expressions for durations between timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds as an exact decimal."""
    return interval.cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal; negative if ``end`` is earlier."""
    return interval_to_seconds(end - start)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down to an integer."""
    return F.floor(seconds_between(start, end)).cast("bigint")
