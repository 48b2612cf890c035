"""Exact pairwise correlations of many time series, computed as a blocked matrix product.

Each pair of symbols is compared only over its shared timestamps, so no sketch or index can prune pairs.
However, the pairs never have to be materialized as rows. Symbols are partitioned into panels of bounded
size, and a panel's values at one timestamp form a vector, indexed by the ``seat`` column. A task streams
the vectors of two panels, accumulates their moment matrices, and returns only the pairs that pass the
thresholds, so its memory use depends only on the panel size. Symbols are assigned to panels in order of
their active periods. Panels are joined only on timestamps where two of their symbols have data, and only
if there are enough such timestamps.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.joins import LookupTable
from wickline.operators.ranks import rank_distinct_values
from wickline.scratch import checkpoint
from wickline.session import shuffle_partitions

SYMBOLS_PER_PANEL = 1_024

_PAIR_SCHEMA = "panel_a long, seat_a long, panel_b long, seat_b long, n_common long, correlation double"
_TIME_BATCH_SIZE = 512
# A variance this small relative to the sum of squares is rounding error, so the series is treated as constant.
_VARIANCE_TOLERANCE = 1e-12


def find_strong_correlations(
    df: DataFrame,
    min_common: int,
    min_correlation: float,
    panel_symbols: int = SYMBOLS_PER_PANEL,
) -> DataFrame:
    """Find symbol pairs with a Pearson correlation >= ``min_correlation`` over >= ``min_common`` shared timestamps.

    ``df`` must have ``symbol``, ``open_time`` and ``value``. Pairs in which either series is constant are excluded.
    """
    spark = df.sparkSession
    df = checkpoint(df)
    activity = F.struct(F.min("open_time"), F.max("open_time"), "symbol").alias(
        "activity"
    )
    symbols = checkpoint(
        df.groupBy("symbol")
        .agg(activity, F.count("*").alias("n"))
        .filter(f"n >= {min_common:d}")
    )
    min_panels_for_parallelism = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    n_panels = max(
        math.ceil(symbols.count() / panel_symbols), min_panels_for_parallelism
    )
    ranked = rank_distinct_values(symbols, [], "activity")
    assignments = ranked.selectExpr(
        "activity.symbol", f"n_below * {n_panels:d} DIV n_group AS panel"
    )
    by_panel = Window.partitionBy("panel")
    index_columns = {
        "seat": F.row_number().over(by_panel.orderBy("symbol")) - 1,
        "seats": F.count("*").over(by_panel),
    }
    symbol_index = LookupTable(assignments.withColumns(index_columns), ["symbol"])

    vectors = (
        symbol_index.join(df)
        .groupBy("open_time", "panel", "seats")
        .agg(
            F.collect_list(F.struct("seat", "value")).alias("vector"),
            F.count("*").alias("present"),
        )
    )
    panel_pair_id = F.expr("CAST(panel_b * (panel_b + 1L) DIV 2 + panel_a AS INT)")
    has_symbol_pair = F.expr(
        "panel_a < panel_b OR (panel_a = panel_b AND present_a > 1)"
    )
    vector_pairs = _add_column_suffix(vectors, "a").join(
        _add_column_suffix(vectors, "b"),
        F.expr("open_time_a = open_time_b") & has_symbol_pair,
    )
    panel_keys = ["panel_a", "panel_b"]
    eligible_pairs = (
        vector_pairs.groupBy(*panel_keys)
        .count()
        .filter(F.col("count") >= min_common)
        .drop("count")
    )
    correlations = (
        LookupTable(eligible_pairs, panel_keys)
        .join(vector_pairs, "left_semi", spread_by="open_time_a")
        .withColumn("panel_pair", panel_pair_id)
        .repartitionById(shuffle_partitions(spark), "panel_pair")
        .sortWithinPartitions("panel_pair", "open_time_a")
        .groupBy("panel_pair")
        .applyInArrow(_make_panel_correlator(min_common, min_correlation), _PAIR_SCHEMA)
    )
    for side in "ab":
        correlations = correlations.join(
            _add_column_suffix(symbol_index.table, side),
            [f"panel_{side}", f"seat_{side}"],
        )
    first = F.least("symbol_a", "symbol_b")
    second = F.greatest("symbol_a", "symbol_b")
    return correlations.select(
        first.alias("symbol_a"), second.alias("symbol_b"), "n_common", "correlation"
    )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _make_panel_correlator(min_common: int, min_correlation: float) -> Callable:
    def correlate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        pair = first_batch.select(["panel_a", "seats_a", "panel_b", "seats_b"])[
            :1
        ].to_pylist()[0]
        moments = np.zeros((6, pair["seats_a"], pair["seats_b"]))
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), _TIME_BATCH_SIZE):
                _accumulate_moments(moments, batch.slice(start, _TIME_BATCH_SIZE))

        count, sum_a, sum_b, sum_sq_a, sum_sq_b, sum_ab = moments
        scaled_var_a = count * sum_sq_a - sum_a**2
        scaled_var_b = count * sum_sq_b - sum_b**2
        has_variance = (scaled_var_a > _VARIANCE_TOLERANCE * count * sum_sq_a) & (
            scaled_var_b > _VARIANCE_TOLERANCE * count * sum_sq_b
        )
        correlation = (count * sum_ab - sum_a * sum_b) / np.sqrt(
            np.where(has_variance, scaled_var_a * scaled_var_b, 1.0)
        )
        is_strong = (
            has_variance & (count >= min_common) & (correlation >= min_correlation)
        )
        idx_a, idx_b = np.nonzero(
            np.triu(is_strong, 1) if pair["panel_a"] == pair["panel_b"] else is_strong
        )
        yield pa.record_batch(
            {
                "panel_a": np.full_like(idx_a, pair["panel_a"]),
                "seat_a": idx_a,
                "panel_b": np.full_like(idx_b, pair["panel_b"]),
                "seat_b": idx_b,
                "n_common": count[idx_a, idx_b].astype(np.int64),
                "correlation": correlation[idx_a, idx_b].clip(-1, 1),
            }
        )

    return correlate


def _accumulate_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add each symbol pair's count, sums, sums of squares and sum of products over shared timestamps, in place."""
    (idx_a, a, mask_a), (idx_b, b, mask_b) = _to_dense_matrices(
        batch["vector_a"]
    ), _to_dense_matrices(batch["vector_b"])
    factors = (
        (mask_a, mask_b),
        (a, mask_b),
        (mask_a, b),
        (a * a, mask_b),
        (mask_a, b * b),
        (a, b),
    )
    for moment, (left, right) in zip(moments, factors, strict=True):
        moment[np.ix_(idx_a, idx_b)] += left.T @ right


def _to_dense_matrices(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbol indices that occur, plus their values and presence mask as timestamp-by-symbol matrices."""
    entries = vectors.flatten()
    symbol_indices, col_idx = np.unique(entries.field("seat"), return_inverse=True)
    row_idx = np.repeat(np.arange(len(vectors)), vectors.value_lengths())
    values, mask = np.zeros((2, len(vectors), len(symbol_indices)))
    values[row_idx, col_idx], mask[row_idx, col_idx] = entries.field("value"), 1.0
    return symbol_indices, values, mask
