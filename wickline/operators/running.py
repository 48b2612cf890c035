"""Cumulative aggregates over a series that can be computed partition by partition.

Each aggregate defines how to accumulate within one window partition, and how to combine that result
with the aggregate of all preceding rows. The same two operations apply both to the rows of a block and
to the block totals of a series.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# exp(550) times any 32-bit float, summed over a series, still fits in a double.
_MAX_EXPONENT = 550.0


@dataclass(frozen=True)
class WindowFrame:
    """Window partitioning and ordering for an aggregate. ``position`` counts series rows, up to ``max_position``."""

    keys: tuple[str | Column, ...]
    order: str
    position: Column
    max_position: float = math.inf

    @cached_property
    def so_far(self) -> WindowSpec:
        """The cumulative window from the start of the partition to the current row."""
        ordered = Window.partitionBy(*self.keys).orderBy(self.order)
        return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A running aggregate of ``value`` that skips nulls."""

    value: Column

    @abstractmethod
    def accumulate(self, value: Column, frame: WindowFrame) -> Column:
        """Aggregate over the frame's partition, up to and including the current row."""

    @abstractmethod
    def combine(self, prefix: Column, local: Column, frame: WindowFrame) -> Column:
        """Merge ``local`` with ``prefix``, the nullable aggregate of all earlier partitions of the series."""


class RunningSum(RunningAggregate):
    """Cumulative sum, which is 0 before the first non-null value."""

    def accumulate(self, value: Column, frame: WindowFrame) -> Column:
        return F.zeroifnull(F.sum(value).over(frame.so_far))

    def combine(self, prefix: Column, local: Column, frame: WindowFrame) -> Column:
        return F.zeroifnull(prefix) + local


class RunningMax(RunningAggregate):
    """Cumulative maximum. For structs whose first field is a timestamp, this gives the latest value."""

    def accumulate(self, value: Column, frame: WindowFrame) -> Column:
        return F.max(value).over(frame.so_far)

    def combine(self, prefix: Column, local: Column, frame: WindowFrame) -> Column:
        return F.greatest(prefix, local)


@dataclass(frozen=True)
class DecayedSum(RunningAggregate):
    """Exponentially weighted cumulative sum, in which the value ``k`` rows back has weight ``decay ** k``.

    Scaling new values up instead of scaling old ones down turns the recurrence into a plain running
    sum. The scale factor would overflow in a long partition, so it resets every ``segment_rows`` rows.
    The previous segment is carried over; anything older has a weight below 1e-238 and is dropped.
    """

    decay: float

    def accumulate(self, value: Column, frame: WindowFrame) -> Column:
        rate = -math.log(self.decay)
        segment_rows = int(_MAX_EXPONENT / rate)
        fits_one_segment = frame.max_position < segment_rows
        scale = F.exp(
            (frame.position if fits_one_segment else frame.position % segment_rows)
            * rate
        )
        scaled = F.zeroifnull(value) * scale
        if fits_one_segment:
            return F.sum(scaled).over(frame.so_far) / scale
        segment = F.floor(frame.position / segment_rows)
        current_sum = F.sum(scaled).over(
            replace(frame, keys=(*frame.keys, segment)).so_far
        )
        previous_sum = F.sum(scaled).over(
            Window.partitionBy(*frame.keys).orderBy(segment).rangeBetween(-1, -1)
        )
        return (
            current_sum + F.zeroifnull(previous_sum) * self.decay**segment_rows
        ) / scale

    def combine(self, prefix: Column, local: Column, frame: WindowFrame) -> Column:
        return (
            F.zeroifnull(prefix * F.exp(frame.position * math.log(self.decay))) + local
        )
