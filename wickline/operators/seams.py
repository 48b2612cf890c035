"""Boundary state that each block of a split series needs from the other blocks.

Each block is aggregated into one summary row: its row count, its first and last few rows, and the totals
of the running aggregates. A window over those summaries gives every block its boundary state: the overlap
rows copied from neighbouring blocks, and the running totals carried over from all earlier blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.blocks import BLOCK_COLUMN
from wickline.operators.running import WindowFrame, RunningAggregate
from wickline.scratch import checkpoint


@dataclass(frozen=True)
class BlockBoundaries:
    """Computes the block boundary state for one scan.

    Attributes:
        keys: The key columns that identify a series.
        frame: The ordered window frame over one block.
        lent: The columns copied into overlap rows, starting with the ordering column.
        behind: The number of overlap rows copied from preceding blocks.
        ahead: The number of overlap rows copied from following blocks.
        running: Running aggregates by name. Each reads its input from the column ``_value_<name>``.
    """

    keys: tuple[str, ...]
    frame: WindowFrame
    lent: Sequence[str]
    behind: int
    ahead: int
    running: Mapping[str, RunningAggregate]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``_rows_before``, ``_rows_after`` and ``_carried_<name>``, plus overlap rows with ``_own`` set to false.

        The join keys match the input's partitioning, so only the boundary state is shuffled.
        """
        boundaries_df = checkpoint(self._from_summaries(self._summarise(df)))
        joined_df = df.join(
            boundaries_df.hint("shuffle_hash"), [*self.keys, BLOCK_COLUMN], "left"
        )
        joined_df = joined_df.select(
            *df.columns, *boundaries_df.drop(*self.keys, BLOCK_COLUMN).columns
        )
        return (
            self._borrow(joined_df)
            if self.behind or self.ahead
            else joined_df.withColumn("_own", F.lit(True))
        )

    def _summarise(self, df: DataFrame) -> DataFrame:
        block_window = Window.partitionBy(*self.frame.keys).orderBy(self.frame.order)
        full_block_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        position = F.col("_position")
        block_size = F.col("_size")
        row_struct = F.struct(*self.lent)
        totals = {
            f"_total_{name}": aggregate.accumulate(F.col(f"_value_{name}"), self.frame)
            for name, aggregate in self.running.items()
        }
        return (
            df.filter(F.col(BLOCK_COLUMN).isNotNull())
            .withColumns(
                {
                    "_position": F.row_number().over(block_window),
                    "_size": F.count("*").over(full_block_window),
                }
            )
            .withColumns(totals)
            .filter(
                (position <= max(self.ahead, 1))
                | (position > block_size - max(self.behind, 1))
            )
            .groupBy(*self.keys, BLOCK_COLUMN, "_size")
            .agg(
                F.min(self.frame.order).alias("_first"),
                F.collect_list(F.when(position <= self.ahead, row_struct)).alias(
                    "_head"
                ),
                F.collect_list(
                    F.when(position > block_size - self.behind, row_struct)
                ).alias("_tail"),
                *(F.max_by(name, position).alias(name) for name in totals),
            )
        )

    def _from_summaries(self, summaries_df: DataFrame) -> DataFrame:
        frame = WindowFrame(self.keys, BLOCK_COLUMN, F.col("_end"))
        series_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        # Blocks are never empty, so n blocks always contain at least n rows.
        preceding_rows = F.flatten(
            F.collect_list("_tail").over(
                series_window.rowsBetween(-max(self.behind, 1), -1)
            )
        )
        following_rows = F.flatten(
            F.collect_list("_head").over(
                series_window.rowsBetween(1, max(self.ahead, 1))
            )
        )
        overlap_rows = F.concat(
            F.slice(F.sort_array(preceding_rows, asc=False), 1, self.behind),
            F.slice(F.sort_array(following_rows), 1, self.ahead),
        )
        cumulative_totals = {
            f"_carried_{name}": aggregate.accumulate(F.col(f"_total_{name}"), frame)
            for name, aggregate in self.running.items()
        }
        return (
            summaries_df.withColumn("_end", F.sum("_size").over(frame.so_far))
            .withColumns(cumulative_totals)
            .select(
                *self.keys,
                BLOCK_COLUMN,
                "_first",
                overlap_rows.alias("_borrowed"),
                (F.col("_end") - F.col("_size")).alias("_rows_before"),
                (
                    F.max("_end").over(Window.partitionBy(*self.keys)) - F.col("_end")
                ).alias("_rows_after"),
                *(
                    F.lag(name).over(series_window).alias(name)
                    for name in cumulative_totals
                ),
            )
        )

    def _borrow(self, joined_df: DataFrame) -> DataFrame:
        """Add overlap rows by exploding each block's first row. A union would lose the partitioning."""
        is_first = F.col(self.frame.order) == F.col("_first")
        # The appended null entry preserves the original row.
        copies = F.when(is_first, F.array_append("_borrowed", F.lit(None)))
        is_original = F.col("_copy").isNull()
        return joined_df.withColumn("_copy", F.explode_outer(copies)).withColumns(
            {
                "_own": is_original,
                **{
                    name: F.when(is_original, F.col(name)).otherwise(
                        F.col("_copy")[name]
                    )
                    for name in self.lent
                },
                **{
                    f"_value_{name}": F.when(is_original, F.col(f"_value_{name}"))
                    for name in self.running
                },
            }
        )
