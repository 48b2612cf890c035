"""Outcome statistics and reliability checks for the barrier labels.

Functions that take ``outcomes`` expect the output of :func:`~wickline.operators.labels.barrier_outcomes`.
Those that take ``features`` compute the labels themselves, because they need extra look-ahead columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import millionths
from wickline.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    month_start,
)
from wickline.operators import chains
from wickline.operators.folds import feature_column_names
from wickline.operators.labels import (
    DEFAULT_RULE,
    BarrierRule,
    barrier_outcomes,
    outcome_counts,
    target_counts,
    barrier_outcomes_with_times,
)
from wickline.operators.ranks import rank_distinct_values
from wickline.operators.resample import with_step_seconds
from wickline.operators.series import BY_TIME
from wickline.schema import CANDLE_KEY, SERIES_KEY

TAIL_ROWS = 15


def tail(labelled: DataFrame, n_rows: int = TAIL_ROWS) -> DataFrame:
    """Return the last ``n_rows`` rows of each series, numbered in chronological order.

    Spark applies the row limit in each map task, so few rows are shuffled even for the longest series.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    ranked = labelled.withColumn(
        "age", F.row_number().over(series_window.orderBy(F.desc("open_time")))
    )
    tail_no = F.row_number().over(series_window.orderBy("open_time"))
    return ranked.filter(F.col("age") <= n_rows).select(
        *CANDLE_KEY, tail_no.alias("tail_no"), "close", "target"
    )


def hit_rates(outcomes: DataFrame) -> DataFrame:
    """Count each outcome per series and compute the win rate among the rows that touched a barrier."""
    counts = outcomes.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"), *outcome_counts()
    )
    return counts.withColumn("hit_rate", _hit_rate())


def non_overlapping_hit_rates(
    features: DataFrame, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Compute hit rates over a sequence of non-overlapping labels, so that each price move counts once."""
    counts = chains.count_non_overlapping_outcomes(
        barrier_outcomes_with_times(features, rule=rule), rule.slow_horizon
    )
    n_links = F.expr("n_take_profit + n_stop_loss + n_timeout AS n_links")
    return counts.select(
        *SERIES_KEY,
        n_links,
        *counts.drop(*SERIES_KEY).columns,
        _hit_rate().alias("hit_rate")
    )


def balance_by_month(labelled: DataFrame) -> DataFrame:
    """Compute class counts per series and month, with subtotals per series, per timeframe and overall."""
    grains = F.array(*map(F.lit, ("month", "series", "timeframe", "all")))
    return (
        labelled.withColumn("month_start", month_start(F.col("open_time")))
        .rollup("timeframe", "symbol", "month_start")
        .agg(grains[F.bit_count(F.grouping_id())].alias("grain"), *target_counts())
        .select(
            "grain",
            "timeframe",
            "symbol",
            "month_start",
            "n_rows",
            "n_down",
            "n_flat",
            "n_up",
        )
        .withColumn(
            "majority_share", F.greatest("n_down", "n_flat", "n_up") / F.col("n_rows")
        )
    )


def time_to_touch(outcomes: DataFrame) -> DataFrame:
    """Count open and resolved labels at each forward row offset, per timeframe and horizon."""
    holding_counts = (
        outcomes.filter("full_horizon")
        .groupBy("timeframe", "horizon", "rows_held", "outcome")
        .count()
        .withColumn("rows_ahead", F.explode(F.sequence(F.lit(1), "horizon")))
    )

    def count_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    return holding_counts.groupBy("timeframe", "horizon", "rows_ahead").agg(
        count_where("rows_held >= rows_ahead").alias("n_waiting"),
        count_where("rows_held = rows_ahead AND outcome = 'take_profit'").alias(
            "n_take_profit"
        ),
        count_where("rows_held = rows_ahead AND outcome = 'stop_loss'").alias(
            "n_stop_loss"
        ),
        (
            count_where("rows_held <= rows_ahead AND outcome != 'timeout'")
            / F.sum("count")
        ).alias("touched_share"),
    )


def decile_outcomes(outcomes: DataFrame) -> DataFrame:
    """Compute class counts in the exact deciles of each feature, per timeframe.

    Values are compared at six decimal places, and ties fall in the same decile.
    """
    group_key = ["timeframe", "feature_name"]
    unpivoted = (
        outcomes.filter("full_horizon")
        .unpivot(
            ["timeframe", "target"],
            feature_column_names(outcomes),
            "feature_name",
            "value",
        )
        .withColumn("value", millionths(F.col("value")))
    )
    decile = F.expr("CAST(1 + 10 * n_below DIV n_group AS INT)")
    return (
        rank_distinct_values(unpivoted, group_key, "value", *target_counts())
        .groupBy(*group_key, decile.alias("decile"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_down", "n_flat", "n_up")
            )
        )
        .withColumn("mean_target", F.expr("(n_up - n_down) / n_rows"))
    )


def labels_spanning_gaps(
    features: DataFrame, timeframes: DataFrame, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Find labels whose row-based horizon spans more time than the same number of consecutive candles."""
    expected_seconds = F.col("horizon").cast("long") * F.col("step_seconds")
    actual_seconds = floor_div(
        micros_between(F.col("open_time"), F.col("horizon_time")), MICROS_PER_SECOND
    )
    return (
        with_step_seconds(barrier_outcomes_with_times(features, rule=rule), timeframes)
        .filter(actual_seconds > expected_seconds)
        .select(
            *CANDLE_KEY,
            "horizon",
            "target",
            expected_seconds.alias("expected_seconds"),
            actual_seconds.alias("actual_seconds")
        )
    )


def intrabar_touches(
    features: DataFrame, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Cross-tabulate each label against the outcome it would have if highs and lows could trigger the barriers."""
    look_ahead = rule.slow_horizon
    outcomes = barrier_outcomes(
        features,
        BY_TIME.upcoming("high", look_ahead),
        BY_TIME.upcoming("low", look_ahead),
        rule=rule,
    )

    def classify_touch(high: Column, low: Column) -> Column:
        hits_upper = high >= F.col("take_profit")
        hits_lower = low <= F.col("stop_loss")
        return (
            F.when(hits_upper & hits_lower, "both")
            .when(hits_upper, "take_profit")
            .when(hits_lower, "stop_loss")
        )

    touches = F.array_compact(
        F.slice(
            F.zip_with("high_ahead", "low_ahead", classify_touch), 1, F.col("horizon")
        )
    )
    return (
        outcomes.filter("full_horizon")
        .groupBy(
            *SERIES_KEY,
            "target",
            F.coalesce(F.get(touches, 0), F.lit("timeout")).alias("intrabar_outcome")
        )
        .agg(F.count("*").alias("n_rows"))
    )


def _hit_rate() -> Column:
    return F.try_divide("n_take_profit", F.col("n_take_profit") + F.col("n_stop_loss"))
