"""Triple-barrier labels with a volume-dependent horizon.

A row's label records which event occurs first in the following closes: the take-profit barrier is hit (1),
the stop-loss barrier is hit (-1), or the horizon expires (0). Both barrier distances are multiples of the
row's ATR. Rows with volume above the recent rolling mean use the shorter horizon.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import as_double
from wickline.operators.blocks import BLOCK_COLUMN
from wickline.operators.series import BY_TIME, ScanStep
from wickline.schema import CANDLE_KEY

OUTCOMES = ("take_profit", "stop_loss", "timeout", "unfinished")
VOLUME_WINDOW = 20


@dataclass(frozen=True)
class BarrierRule:
    """Barrier distances in ATRs and horizons in rows."""

    pt_multiplier: float = 2.0
    sl_multiplier: float = 1.0
    fast_horizon: int = 8
    slow_horizon: int = 16

    def __post_init__(self) -> None:
        if self.pt_multiplier < 0 or self.sl_multiplier < 0:
            raise ValueError("Barrier multipliers must not be negative.")
        if not 1 <= self.fast_horizon <= self.slow_horizon:
            raise ValueError("Horizons must satisfy 1 <= fast_horizon <= slow_horizon.")

    def as_struct(self) -> Column:
        """Return the rule as a struct literal, so that one table can be evaluated under several rules."""
        return F.expr(
            f"named_struct('pt_multiplier', double('{self.pt_multiplier}'), "
            f"'sl_multiplier', double('{self.sl_multiplier}'), "
            f"'fast_horizon', {self.fast_horizon:d}, 'slow_horizon', {self.slow_horizon:d})"
        )


DEFAULT_RULE = BarrierRule()


def volume_mean() -> ScanStep:
    """Add ``vol_mean``, the rolling mean volume over the last 20 rows, including the current row."""
    layer = {"vol_mean": BY_TIME.rolling_mean(as_double("volume"), VOLUME_WINDOW)}
    return ScanStep([layer], reads=["volume"], behind=VOLUME_WINDOW - 1)


def first_touch_offset(lookahead: int) -> Column:
    """Return the row offset of the first barrier touch in the next ``lookahead`` closes, or null if there is none.

    Unlike a higher-order array function, the unrolled ``CASE`` supports codegen and stops at the first match.
    """
    closes = (f"get(close_ahead, {index})" for index in range(lookahead))
    cases = (
        f"WHEN {close} >= take_profit OR {close} <= stop_loss THEN {offset}"
        for offset, close in enumerate(closes, 1)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def barrier_prices(rule: Column) -> dict[str, Column]:
    """Return the ``take_profit`` and ``stop_loss`` prices, computed from each row's close and ATR."""
    return {
        "take_profit": as_double("close") + F.col("atr") * rule["pt_multiplier"],
        "stop_loss": as_double("close") - F.col("atr") * rule["sl_multiplier"],
    }


def apply_barriers(df: DataFrame, rule: Column, lookahead: int) -> DataFrame:
    """Compute each row's outcome independently. Requires ``vol_mean`` and ``lookahead`` closes in ``close_ahead``."""
    is_high_volume = as_double("volume") > F.col("vol_mean")
    outcome = (
        F.when(~F.col("full_horizon"), "unfinished")
        .when(F.col("exit_close") >= F.col("take_profit"), "take_profit")
        .when(F.col("exit_close") <= F.col("stop_loss"), "stop_loss")
        .otherwise("timeout")
    )
    horizon = F.when(is_high_volume, rule["fast_horizon"]).otherwise(
        rule["slow_horizon"]
    )
    return (
        df.withColumns({"horizon": horizon, **barrier_prices(rule)})
        .withColumn("full_horizon", F.expr("size(close_ahead) >= horizon"))
        .withColumn(
            "rows_held",
            F.when(
                F.col("full_horizon"), F.least(first_touch_offset(lookahead), "horizon")
            ),
        )
        .withColumn("exit_close", F.expr("get(close_ahead, rows_held - 1)"))
        .withColumn("outcome", outcome)
        .withColumn(
            "target",
            F.expr(
                "CASE outcome WHEN 'take_profit' THEN 1L WHEN 'stop_loss' THEN -1L ELSE 0L END"
            ),
        )
    )


def barrier_outcomes(
    features: DataFrame, *extra_steps: ScanStep, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Label feature rows and keep the intermediate columns. ``extra_steps`` are computed in the same pass.

    Adds ``vol_mean``, ``close_ahead``, ``horizon``, ``take_profit``, ``stop_loss``, ``full_horizon``,
    ``rows_held``, ``exit_close``, ``outcome`` and ``target``. Only closes are compared with the barriers,
    comparisons are inclusive, and the upper barrier is checked first. A row whose horizon extends past the
    end of its series is ``unfinished`` and has target 0, even if a remaining close touches a barrier.
    """
    scanned = BY_TIME.scan(
        features,
        volume_mean(),
        BY_TIME.upcoming("close", rule.slow_horizon),
        *extra_steps,
    )
    return apply_barriers(scanned, rule.as_struct(), rule.slow_horizon)


def barrier_outcomes_with_times(
    features: DataFrame, *extra_steps: ScanStep, rule: BarrierRule = DEFAULT_RULE
) -> DataFrame:
    """Return :func:`barrier_outcomes` with the open times of the exit row and of the horizon's last row."""
    open_times_step = BY_TIME.upcoming("open_time", rule.slow_horizon)
    return barrier_outcomes(
        features, open_times_step, *extra_steps, rule=rule
    ).withColumns(
        {
            "exit_time": F.expr("get(open_time_ahead, rows_held - 1)"),
            "horizon_time": F.expr("get(open_time_ahead, horizon - 1)"),
        }
    )


def label_candles(features: DataFrame, rule: BarrierRule = DEFAULT_RULE) -> DataFrame:
    """Add or replace ``target``. Requires the series key, ``open_time``, ``close``, ``volume`` and ``atr``."""
    # Temporarily rename the pass-through columns so that intermediate columns cannot overwrite them.
    input_columns = features.drop("target").columns
    temp_names = {
        name: f"input {name}"
        for name in input_columns
        if name not in (*CANDLE_KEY, "close", "volume", "atr", BLOCK_COLUMN)
    }
    outcomes = barrier_outcomes(features.withColumnsRenamed(temp_names), rule=rule)
    return outcomes.select(
        *(temp_names.get(name, name) for name in input_columns), "target"
    ).toDF(*input_columns, "target")


def outcome_counts() -> list[Column]:
    """Return one count aggregate per outcome: ``n_take_profit``, ``n_stop_loss`` and so on."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in OUTCOMES
    ]


def target_counts() -> list[Column]:
    """Return the aggregates ``n_rows``, plus ``n_down``, ``n_flat`` and ``n_up`` for targets -1, 0 and 1."""
    target_by_alias = {"n_down": -1, "n_flat": 0, "n_up": 1}
    counts = [
        F.count_if(F.col("target") == target).alias(name)
        for name, target in target_by_alias.items()
    ]
    return [F.count("*").alias("n_rows"), *counts]
