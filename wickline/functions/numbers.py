"""Strict numeric parsing and helpers for null-aware comparisons.

A plain cast is too permissive for validation: it accepts ``12.5f``, ``NaN`` and ``0x1p3`` as numbers.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# The maximum 32-bit float, in its usual decimal representation.
FLOAT_MAX = 3.4028235e38


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse ASCII digits with an optional sign as ``data_type``. Return null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal with an optional sign and exponent as ``data_type``. Return null on invalid input.

    Overflow produces an infinity, which :func:`in_float_range` rejects.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(data_type))


def in_float_range(number: Column) -> Column:
    """Return whether a number is non-null and within the 32-bit float range."""
    return F.coalesce(F.abs(number) <= FLOAT_MAX, F.lit(False))


def millionths(number: Column) -> Column:
    """Scale a double by 1e6 and round half away from zero, without allocating a decimal per row."""
    scaled = number * 1e6
    return F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, scaled + F.signum(scaled) / 2
    ).otherwise(F.rint(scaled))


def as_double(col_name: str) -> Column:
    """Cast a stored float column to double for arithmetic."""
    return F.col(col_name).cast("double")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def any_null(col_names: Iterable[str]) -> Column:
    """Return whether any of the columns is null. Unlike ``dropna``, this does not treat NaN as missing."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in col_names))
