"""Row-level column expressions for technical indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numbers import as_double

# Avoids division by zero when the average loss is 0.
RSI_EPSILON = 1e-10


def sell_volume() -> Column:
    """Return the taker sell volume."""
    return as_double("volume") - as_double("taker_buy_base")


def volume_delta() -> Column:
    """Return the taker buy volume minus the taker sell volume."""
    return as_double("taker_buy_base") - sell_volume()


def percent_distance(price: Column, level: Column) -> Column:
    """Return the percentage difference of ``price`` from ``level``, or null if ``level`` is 0."""
    return F.try_divide(price - level, level) * 100


def gain(change: Column) -> Column:
    """Return the positive part of a price change, or 0 if the change is null."""
    return F.when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of the negative part of a price change, or 0 if the change is null."""
    return F.when(change < 0, -change).otherwise(0.0)


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Return the RSI, from 0 to 100. Constant prices give 0, not 50."""
    return 100 - 100 / (1 + avg_gain / (avg_loss + RSI_EPSILON))


def true_range(previous_close: Column) -> Column:
    """Return the candle's high-low range, extended to include the previous close. Null terms are ignored."""
    high, low = as_double("high"), as_double("low")
    return F.greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )
