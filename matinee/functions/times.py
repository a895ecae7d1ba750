"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``, unaffected by the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, trunc, try_add, try_multiply

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(20,6)")).cast("bigint")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp, or null on overflow."""
    return try_add(expr(_EPOCH), try_multiply(expr("INTERVAL 1 SECOND"), seconds))


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(timestamp.cast("date"), "week")
