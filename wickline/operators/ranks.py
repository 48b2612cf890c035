"""Ranks and quantiles within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.scratch import checkpoint


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its rank in the group and any ``aggregates``.

    ``n_equal`` counts the rows with that value, ``n_below`` the rows with a smaller value and ``n_group``
    all rows in the group. Duplicates are aggregated before the shuffle and the distinct values are
    range-partitioned evenly, so the group-wide window only processes per-range totals.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("n_equal"), *aggregates
    )
    # Range bounds are sampled, so checkpoint to keep the partitioning consistent across both reads.
    ranges = checkpoint(
        counts.repartitionByRange(*keys, value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = (
        ranges.groupBy(*keys, "_range")
        .agg(F.sum("n_equal").alias("n_equal"))
        .select(
            *keys,
            "_range",
            _count_preceding_rows(keys, "_range").alias("_offset"),
            F.sum("n_equal").over(Window.partitionBy(*keys)).alias("n_group"),
        )
    )
    n_below = F.col("_offset") + _count_preceding_rows([*keys, "_range"], value_col)
    return ranges.join(offsets, [*keys, "_range"]).select(
        *counts.columns, n_below.alias("n_below"), "n_group"
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate :func:`rank_distinct_values` output to the value at a 1-based position in the sorted group."""
    return F.max(F.when(F.col("n_below") < position, F.col(value_col)))


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return an ``estimate`` per group and ``pct``, with a rank error of at most ``n_rows`` / 10,000."""
    estimates = F.percentile_approx(
        value_col, [percent / 100 for percent in percents], 10_000
    )
    estimate_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        df.groupBy(*keys)
        .agg(F.count(value_col).alias("n_rows"), estimates.alias("estimates"))
        .select(
            *keys, "n_rows", F.explode(estimate_by_percent).alias("pct", "estimate")
        )
        .select(*keys, "pct", "n_rows", "estimate")
    )


def _count_preceding_rows(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("n_equal").over(window))
