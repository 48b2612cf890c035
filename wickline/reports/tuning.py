"""Parameter sweeps for indicators and barriers. Window computations are shared across all parameter values."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import as_double
from wickline.operators import indicators
from wickline.operators.labels import (
    DEFAULT_RULE,
    BarrierRule,
    apply_barriers,
    barrier_outcomes,
    outcome_counts,
    volume_mean,
)
from wickline.operators.series import BY_TIME
from wickline.schema import SERIES_KEY

SWEEP_SPANS = (20, 50, 200, 1_000, 20_000)
SWEEP_RULES = tuple(
    BarrierRule(pt_multiplier, sl_multiplier, *horizons)
    for pt_multiplier, sl_multiplier, horizons in product(
        (1.0, 1.5, 2.0, 3.0), (0.5, 1.0, 2.0), ((8, 16), (6, 18))
    )
)

# Take-profit multipliers are searched from 0.01 to 10 in steps of 0.01.
_STEPS_PER_ATR = 100
_MAX_STEP = 1_000
_MIN_DEVIATION = 1e-9


def ema_span_sweep(candles: DataFrame, spans: Sequence[int] = SWEEP_SPANS) -> DataFrame:
    """Return the mean absolute close-to-EMA distance and the distance-label correlation per series and span."""
    steps = [*indicators.feature_steps(), *map(indicators.ema, spans)]
    features = indicators.filter_complete_rows(
        BY_TIME.scan(BY_TIME.in_blocks(candles), *steps)
    )
    by_span = F.create_map(
        *(
            col
            for span in spans
            for col in (F.lit(span), F.col(f"feature_dist_ema_{span}"))
        )
    )
    stddevs = F.stddev_pop("distance"), F.stddev_pop("target")
    correlation = F.try_divide(
        F.covar_pop("distance", "target"), stddevs[0] * stddevs[1]
    )
    return (
        barrier_outcomes(features)
        .filter("full_horizon")
        .select(*SERIES_KEY, "target", F.explode(by_span).alias("span", "distance"))
        .filter(F.col("distance").isNotNull())
        .groupBy(*SERIES_KEY, "span")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(F.abs("distance")).alias("mean_abs_distance"),
            F.when(F.least(*stddevs) >= _MIN_DEVIATION, correlation).alias(
                "target_correlation"
            ),
        )
    )


def barrier_sweep(
    features: DataFrame, rules: Sequence[BarrierRule] = SWEEP_RULES
) -> DataFrame:
    """Return the outcome counts per series and barrier rule."""
    lookahead = max(rule.slow_horizon for rule in rules)
    df = BY_TIME.scan(features, volume_mean(), BY_TIME.upcoming("close", lookahead))
    all_rules = F.array(*(rule.as_struct() for rule in rules))
    labeled = apply_barriers(
        df.select("*", F.posexplode(all_rules).alias("rule_no", "rule")),
        F.col("rule"),
        lookahead,
    )
    counts = labeled.groupBy(*SERIES_KEY, "rule_no").agg(
        F.struct(*outcome_counts()).alias("counts")
    )
    return counts.withColumn("rule", all_rules[F.col("rule_no")]).select(
        *SERIES_KEY, "rule.*", "counts.*"
    )


def calibrate_take_profit(
    features: DataFrame, rule: BarrierRule = DEFAULT_RULE, rows_per_win: int = 3
) -> DataFrame:
    """Find the smallest take-profit multiplier per series with a win rate of at most ``1 / rows_per_win``.

    As the multiplier increases, a row's outcome changes at most once. Each row emits its initial outcome
    and that transition; a cumulative sum over at most 1,000 steps per series gives the counts at every step.
    """
    wins = F.col("wins")
    deltas = (
        _win_transitions(barrier_outcomes(features, rule=rule).filter("full_horizon"))
        .groupBy(*SERIES_KEY, "step")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(wins).alias("n_take_profit"),
            F.sum(F.when(F.col("stopped"), F.col("rows") - wins).otherwise(0)).alias(
                "n_stop_loss"
            ),
        )
    )
    window = Window.partitionBy(*SERIES_KEY).orderBy("step")
    counts = deltas.withColumns(
        {
            name: F.sum(name).over(window)
            for name in deltas.drop(*SERIES_KEY, "step").columns
        }
    )
    result = F.struct(
        (F.col("step") / _STEPS_PER_ATR).alias("pt_multiplier"),
        "n_take_profit",
        "n_stop_loss",
        F.expr("n_rows - n_take_profit - n_stop_loss").alias("n_timeout"),
    )
    within_limit = F.col("n_take_profit") * rows_per_win <= F.col("n_rows")
    calibrated = counts.groupBy(*SERIES_KEY, "n_rows").agg(
        F.min(F.when(within_limit, result)).alias("least")
    )
    return calibrated.select(*SERIES_KEY, "n_rows", "least.*")


def _win_transitions(outcomes: DataFrame) -> DataFrame:
    """Emit each row's win flag at the first step, plus a delta at the step (if any) where the flag flips."""
    stop_row = F.array_position(
        F.transform("close_ahead", lambda close: close <= F.col("stop_loss")), True
    )
    stopped = F.col("stop_row").between(1, F.col("horizon"))
    # The upper barrier is checked first, so the close that hits the stop-loss can still count as a win.
    best_close = F.array_max(
        F.slice(
            "close_ahead",
            1,
            F.when(stopped, F.col("stop_row")).otherwise(F.col("horizon")),
        )
    )

    def win_flag_at(step: Column) -> Column:
        return (
            F.col("best_close")
            >= as_double("close") + F.col("atr") * (step / _STEPS_PER_ATR)
        ).cast("int")

    df = (
        outcomes.withColumn("stop_row", stop_row)
        .select(
            *SERIES_KEY,
            "close",
            "atr",
            stopped.alias("stopped"),
            best_close.alias("best_close"),
        )
        .withColumns({"wins_first": win_flag_at(F.lit(1)), "last_same": F.lit(1)})
    )
    # Binary search with the same comparison as the labels; a closed-form solution could differ by a rounding error.
    for bit in reversed(range(_MAX_STEP.bit_length())):
        candidate_step = F.col("last_same") + 2**bit
        is_unchanged = win_flag_at(candidate_step) == F.col("wins_first")
        df = df.withColumn(
            "last_same",
            F.when(is_unchanged, candidate_step).otherwise(F.col("last_same")),
        )
    events = F.expr(
        "stack(2, 1, 1, wins_first, last_same + 1, 0, 1 - 2 * wins_first) AS (step, rows, wins)"
    )
    return df.select(*SERIES_KEY, "stopped", events).filter(F.col("step") <= _MAX_STEP)
