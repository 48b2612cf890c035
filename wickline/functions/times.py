"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert NTZ values through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The limit of a nanosecond timestamp (years 1677 to 2262). Epoch values given in microseconds exceed it.
MAX_EPOCH_MILLIS = 9_223_372_036_854

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding towards negative infinity."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def to_micros(time: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(F.expr(_EPOCH), time)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def from_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a timestamp."""
    return from_micros(millis * 1_000)


def floor_time(time: Column, step_seconds: Column | int) -> Column:
    """Round ``time`` down to a multiple of ``step_seconds``."""
    return time - F.expr(_MICROSECOND) * F.pmod(
        to_micros(time), step_seconds * MICROS_PER_SECOND
    )


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time.cast("date"), "month")
