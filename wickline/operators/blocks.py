"""Split long series into blocks of bounded size, so that no task has to hold a whole series.

A series is split if it has more rows than one core's share of the table. Series above a million rows are
always split; those below a quarter of a million never are, as the overhead would outweigh the gain.

A block is a range of the ordering column. Each long series gets its own range width, measured where its
rows are densest, so bursts and irregular timestamps cannot overfill a block. A row's block ID then
depends only on the row and the width for its series, so assigning it requires no sort.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import floor_div, to_micros
from wickline.operators.joins import LookupTable
from wickline.scratch import checkpoint
from wickline.session import configured, shuffle_partitions

BLOCK_COLUMN = "series_block"
# If set, every series with more rows than this is split into blocks of at most this many rows.
BLOCK_ROWS_CONFIG_KEY = "spark.wickline.blockRows"

_MIN_SPLIT_THRESHOLD = 250_000
_MAX_SPLIT_THRESHOLD = 1_000_000
# Blocks are hash-partitioned, so several per core are needed to balance the load.
_BLOCKS_PER_SHARE = 8
_MIN_BLOCK_ROWS = 30_000
_MIN_TASK_ROWS = 5_000
# Under dynamic allocation a session can start with very few cores.
_MIN_CORES = 8
_SLOTS_PER_BLOCK = 64
_TIME_TO_TICKS = {
    "timestamp_ntz": to_micros,
    "timestamp": F.unix_micros,
    "date": F.unix_date,
}


@dataclass(frozen=True)
class BlockMetadata:
    """The block layout, stored as column metadata on the block column."""

    ordering: list[str]
    max_rows: int
    any_cut: bool


def get_block_metadata(df: DataFrame) -> BlockMetadata | None:
    """Return the block metadata of ``df``, or ``None`` if it has no block column."""
    return (
        BlockMetadata(**df.schema[BLOCK_COLUMN].metadata)
        if BLOCK_COLUMN in df.columns
        else None
    )


def assign_blocks(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Measure the series, add the block column (null for unsplit series) and repartition by series and block.

    If any series is split, the result is computed eagerly and checkpointed to the shared scratch directory.
    """
    df = df.drop(BLOCK_COLUMN)
    sizes_df = df.groupBy(*keys).count()
    total_rows, max_series_rows = sizes_df.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(max(count))"
    ).first()
    split_threshold, block_rows = _compute_row_limits(df.sparkSession, total_rows)
    metadata = asdict(
        BlockMetadata(
            [*keys, order_col],
            min(max_series_rows, split_threshold),
            any_cut=max_series_rows > split_threshold,
        )
    )
    # Window cost scales with rows, not bytes, so set the partition count explicitly instead of leaving it to AQE.
    n_tasks = min(
        max(total_rows // _MIN_TASK_ROWS, _MIN_CORES),
        shuffle_partitions(df.sparkSession),
    )
    if max_series_rows <= split_threshold:
        return df.repartition(n_tasks, *keys).select(
            "*", F.lit(None).cast("long").alias(BLOCK_COLUMN, metadata=metadata)
        )

    splitter = _SeriesSplitter(df, keys, order_col, split_threshold, block_rows)
    block_id = floor_div(splitter.tick(F.col(order_col)), F.col("_width")).alias(
        BLOCK_COLUMN, metadata=metadata
    )
    blocked_df = (
        splitter.join(splitter.widths(), "left")
        .select(*df.columns, block_id)
        .repartition(n_tasks, *keys, BLOCK_COLUMN)
    )
    # Every scan reads the blocks twice, once to compute the state at block boundaries. Disable AQE because only a
    # non-adaptive plan passes its partitioning and sort order on to the checkpoint.
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return checkpoint(
            blocked_df.sortWithinPartitions(*keys, BLOCK_COLUMN, order_col)
        )


def _compute_row_limits(spark: SparkSession, total_rows: int) -> tuple[int, int]:
    """Return the row count above which a series is split, and the maximum rows per block."""
    if limit := spark.conf.get(BLOCK_ROWS_CONFIG_KEY, None):
        return int(limit), int(limit)
    rows_per_core = min(
        total_rows // max(spark.sparkContext.defaultParallelism, _MIN_CORES),
        _MAX_SPLIT_THRESHOLD,
    )
    return max(rows_per_core, _MIN_SPLIT_THRESHOLD), max(
        rows_per_core // _BLOCKS_PER_SHARE, _MIN_BLOCK_ROWS
    )


@dataclass(frozen=True)
class _SeriesSplitter:
    rows: DataFrame
    keys: Sequence[str]
    order: str
    whole_rows: int
    block_rows: int

    def tick(self, order_value: Column) -> Column:
        """Convert a value of the ordering column to integer ticks."""
        type_name = self.rows.schema[self.order].dataType.typeName()
        return (
            _TIME_TO_TICKS[type_name](order_value)
            if type_name in _TIME_TO_TICKS
            else order_value
        )

    def join(self, lookup_df: DataFrame, how: str) -> DataFrame:
        """Join the rows to a lookup table that has one row per long series."""
        return LookupTable(lookup_df, self.keys, stored=True).join(
            self.rows, how, spread_by=self.order
        )

    def widths(self) -> DataFrame:
        """Return a ``_width`` in ticks for each long series, such that no block exceeds ``block_rows`` rows.

        Rows are counted in slots much narrower than an average block, and a block spans as many slots as
        would fit if all were as dense as the densest. If a single slot already exceeds the limit, that
        series is recounted with slots at least 64 times narrower.
        """
        tick_span = self.tick(F.max(self.order)).cast("decimal(20, 0)") - self.tick(
            F.min(self.order)
        )
        size_and_span = F.struct(
            F.count("*").alias("size"), tick_span.cast("double").alias("span")
        ).alias("fullest")
        size = F.col("fullest.size")
        span = F.col("fullest.span")
        slot_width = F.greatest(
            F.floor(span * self.block_rows / (size * _SLOTS_PER_BLOCK)), F.lit(1)
        )
        block_width = F.col("_slot") * F.greatest(
            F.floor(self.block_rows / size), F.lit(1)
        )
        is_oversized = (size > self.block_rows) & (span > 0)

        pending_df = checkpoint(
            self.rows.groupBy(*self.keys)
            .agg(size_and_span)
            .filter(size > self.whole_rows)
        )
        width_dfs = []
        while not width_dfs or not pending_df.isEmpty():
            densest_slots_df = checkpoint(
                self.join(
                    pending_df.select(*self.keys, slot_width.alias("_slot")), "inner"
                )
                .groupBy(
                    *self.keys,
                    "_slot",
                    floor_div(self.tick(F.col(self.order)), F.col("_slot")),
                )
                .agg(size_and_span)
                .groupBy(*self.keys, "_slot")
                .agg(F.max("fullest").alias("fullest"))
            )
            width_dfs.append(
                densest_slots_df.filter(~is_oversized).select(
                    *self.keys, block_width.alias("_width")
                )
            )
            pending_df = densest_slots_df.filter(is_oversized)
        return reduce(lambda acc, df: acc.union(df), width_dfs)
