"""Exact row-based window functions over series of any length.

``Window.partitionBy(series)`` sends a whole series to one task. :meth:`SeriesOrdering.scan` gives the
same results with windows that are partitioned by series *and block*. Long series are split into blocks
(:mod:`~wickline.operators.blocks`). Each block receives overlap rows from its neighbours and the running
totals of earlier blocks (:mod:`~wickline.operators.seams`). It is then windowed independently, and the
overlap rows are dropped.

A scan preserves the partitioning, so chained scans shuffle the rows only once. If no series was split,
boundary handling is skipped and a scan only evaluates its window functions.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.blocks import BLOCK_COLUMN, assign_blocks, get_block_metadata
from wickline.operators.running import WindowFrame, RunningAggregate
from wickline.operators.seams import BlockBoundaries
from wickline.schema import SERIES_KEY

Layer = Mapping[str, Column]


@dataclass(frozen=True)
class ScanStep:
    """A specification of the columns that a scan adds.

    Attributes:
        layers: Column expressions by name. A layer may reference the running aggregates and earlier layers.
            Columns whose names start with an underscore are dropped from the result.
        running: Cumulative aggregates from the start of the series, by name.
        reads: The input columns that the layers read from other rows.
        behind: The total lookback of the layers, in rows.
        ahead: The total lookahead of the layers, in rows.
    """

    layers: Sequence[Layer] = ()
    running: Mapping[str, RunningAggregate] = field(default_factory=dict)
    reads: Sequence[str] = ()
    behind: int = 0
    ahead: int = 0


@dataclass(frozen=True)
class SeriesOrdering:
    """Series identified by ``keys``, each ordered by a time or integer column that is unique within the series."""

    keys: tuple[str, ...]
    order: str

    @cached_property
    def window(self) -> WindowSpec:
        """The window spec to use in the layers of a :class:`ScanStep`."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(self.order)

    def in_blocks(self, df: DataFrame) -> DataFrame:
        """Add the block column unless it already exists for this ordering.

        Call this before chaining scans so that series sizes are computed only once. The column stays valid
        after filters and projections; drop it before adding rows or writing the DataFrame.
        """
        block_metadata = get_block_metadata(df)
        if block_metadata and block_metadata.ordering == [*self.keys, self.order]:
            return df
        return assign_blocks(df, self.keys, self.order)

    def scan(self, df: DataFrame, *steps: ScanStep) -> DataFrame:
        """Add the columns of independent steps in one pass, preserving every input row."""
        result_df = self.in_blocks(df)
        block_metadata = get_block_metadata(result_df)
        frame = WindowFrame(
            (*self.keys, BLOCK_COLUMN),
            self.order,
            F.col("_position"),
            block_metadata.max_rows,
        )
        aggregates = {name: agg for step in steps for name, agg in step.running.items()}
        totals = {
            name: agg.accumulate(F.col(f"_value_{name}"), frame)
            for name, agg in aggregates.items()
        }
        value_columns = {
            f"_value_{name}": agg.value for name, agg in aggregates.items()
        }

        if block_metadata.any_cut:
            overlap_columns = list(
                dict.fromkeys(
                    [self.order, *(name for step in steps for name in step.reads)]
                )
            )
            lookback = max(step.behind for step in steps)
            lookahead = max(step.ahead for step in steps)
            result_df = BlockBoundaries(
                self.keys, frame, overlap_columns, lookback, lookahead, aggregates
            ).attach(result_df.withColumns(value_columns))
            position = F.count_if("_own").over(frame.so_far)
            totals = {
                name: aggregates[name].combine(
                    F.col(f"_carried_{name}"), totals[name], frame
                )
                for name in totals
            }
        else:
            boundary_defaults = {
                "_own": F.lit(True),
                "_rows_before": F.lit(0),
                "_rows_after": F.lit(0),
            }
            result_df = result_df.withColumns(value_columns | boundary_defaults)
            position = F.row_number().over(self.window).cast("long")

        for layer in _fuse_layers([{"_position": position}, totals], steps):
            result_df = result_df.withColumns(layer)
        temp_columns = {
            name
            for name in result_df.columns
            if name.startswith("_") or name == BLOCK_COLUMN
        }
        return result_df.filter("_own").drop(*temp_columns.difference(df.columns))

    def numbering(self) -> ScanStep:
        """Return a step that adds the zero-based ``row_index`` and ``series_rows``, the row count of the series."""
        rows_before = F.zeroifnull("_rows_before")
        rows_after = F.zeroifnull("_rows_after")
        full_block_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            "row_index": rows_before + F.col("_position") - 1,
            "series_rows": rows_before
            + F.count_if("_own").over(full_block_window)
            + rows_after,
        }
        # _position is only available after the first layer.
        return ScanStep([{}, columns])

    def shifted(self, column: str, offset: int, output_column: str) -> ScanStep:
        """Return a step that adds ``output_column``: the value ``offset`` rows later (earlier if negative), or null."""
        layer = {output_column: F.lead(column, offset).over(self.window)}
        return ScanStep(
            [layer], reads=[column], behind=max(-offset, 0), ahead=max(offset, 0)
        )

    def upcoming(self, column: str, num_rows: int) -> ScanStep:
        """Return a step that adds ``<column>_ahead``, an array of the next ``num_rows`` values.

        The column must not contain nulls. The array is shorter near the end of the series.
        """
        next_values = F.collect_list(column).over(self.window.rowsBetween(1, num_rows))
        return ScanStep(
            [{f"{column}_ahead": next_values}], reads=[column], ahead=num_rows
        )

    def rolling_mean(self, value: Column, window_size: int) -> Column:
        """Return a layer expression for the mean of the last ``window_size`` rows, including the current row.

        The result is null if the window is incomplete or contains a null.
        """
        if window_size < 1:
            raise ValueError(f"A rolling mean needs at least 1 row, not {window_size}.")
        # Spark recomputes a sliding frame for every row. Propagating nulls as NaN avoids a separate count aggregate.
        window_sum = F.sum(F.coalesce(value, F.lit(math.nan))).over(
            self.window.rowsBetween(1 - window_size, 0)
        )
        has_enough_rows = (
            F.lag(self.order, window_size - 1).over(self.window).isNotNull()
        )
        return F.when(has_enough_rows, F.nanvl(window_sum / window_size, F.lit(None)))


def _fuse_layers(
    running_layers: Sequence[Layer], steps: Sequence[ScanStep]
) -> Iterator[Layer]:
    """Merge layers of equal depth so that they share a window operator.

    If a step has running aggregates, its layers are placed after ``running_layers``.
    """
    padding = [{}] * len(running_layers)
    step_layers = (
        [*padding, *step.layers] if step.running else step.layers for step in steps
    )
    for layers in zip_longest(running_layers, *step_layers, fillvalue={}):
        if columns := {
            name: column for layer in layers for name, column in layer.items()
        }:
            yield columns


BY_TIME = SeriesOrdering(SERIES_KEY, "open_time")
