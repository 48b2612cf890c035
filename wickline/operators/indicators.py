"""Order-flow, trend, momentum and volatility indicators.

Each indicator is a :class:`~wickline.operators.series.ScanStep`, so any combination runs in a single pass::

    BY_TIME.scan(candles, ema(50), ema(200), rsi())

Lookback windows are row-based, not time-based: gaps in a series are not filled.
"""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions import formulas
from wickline.functions.numbers import any_null, as_double
from wickline.operators.running import DecayedSum, RunningSum
from wickline.operators.series import BY_TIME, ScanStep
from wickline.schema import FEATURE_COLUMNS

EMA_SPAN = 200
PERIOD = 14


def cvd() -> ScanStep:
    """Add ``volume_delta`` and its cumulative sum ``feature_cvd``, which continues after null rows."""
    delta = formulas.volume_delta()
    columns = {
        "volume_delta": delta,
        "feature_cvd": F.when(delta.isNotNull(), F.col("_delta_sum")),
    }
    return ScanStep([columns], running={"_delta_sum": RunningSum(delta)})


def ema(span: int = EMA_SPAN) -> ScanStep:
    """Add ``ema_<span>`` and the close's percent distance from it, ``feature_dist_ema_<span>``.

    The average covers every close so far and is normalized by the sum of their weights, so it is
    defined from the first row. A null close has zero weight and yields null, but older closes still decay.
    """
    if span < 2:
        raise ValueError(f"An exponential mean needs a span of at least 2, not {span}.")
    decay = (span - 1) / (span + 1)
    close, ema_col = as_double("close"), f"ema_{span}"
    close_sum_col = f"_close_sum_{span}"
    weight_sum_col = f"_weight_sum_{span}"
    return ScanStep(
        layers=[
            {
                ema_col: F.when(
                    close.isNotNull(), F.try_divide(close_sum_col, weight_sum_col)
                )
            },
            {
                f"feature_dist_{ema_col}": formulas.percent_distance(
                    close, F.col(ema_col)
                )
            },
        ],
        running={
            close_sum_col: DecayedSum(close, decay),
            weight_sum_col: DecayedSum(close.isNotNull().cast("double"), decay),
        },
    )


def rsi(period: int = PERIOD) -> ScanStep:
    """Add ``diff``, ``gain``, ``loss``, the simple average gain and loss over ``period`` rows, and ``feature_rsi``."""
    diff = as_double("close") - as_double("_previous_close")
    gain = formulas.gain(diff)
    loss = formulas.loss(diff)
    return ScanStep(
        layers=[
            {"_previous_close": F.lag("close").over(BY_TIME.window)},
            {
                "diff": diff,
                "gain": gain,
                "loss": loss,
                "avg_gain": BY_TIME.rolling_mean(gain, period),
                "avg_loss": BY_TIME.rolling_mean(loss, period),
            },
            {
                "feature_rsi": formulas.relative_strength_index(
                    F.col("avg_gain"), F.col("avg_loss")
                )
            },
        ],
        reads=["close"],
        behind=period,
    )


def atr(period: int = PERIOD) -> ScanStep:
    """Add ``true_range`` and ``atr``, its simple (not Wilder-smoothed) moving average over ``period`` rows."""
    true_range = formulas.true_range(as_double("_previous_close"))
    return ScanStep(
        layers=[
            {"_previous_close": F.lag("close").over(BY_TIME.window)},
            {"true_range": true_range, "atr": BY_TIME.rolling_mean(true_range, period)},
        ],
        reads=["high", "low", "close"],
        behind=period,
    )


@cache
def feature_steps() -> tuple[ScanStep, ...]:
    """Return the feature dataset's indicator steps, cached to avoid rebuilding expressions for every micro-batch."""
    return cvd(), ema(), rsi(), atr()


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any candle or indicator column."""
    return df.filter(~any_null(FEATURE_COLUMNS))


def candle_features(candles: DataFrame) -> DataFrame:
    """Add all indicators and drop incomplete rows, including the 13 warm-up rows of each series.

    Non-candle columns are passed through after the indicator columns.
    """
    extra_columns = [name for name in candles.columns if name not in FEATURE_COLUMNS]
    return filter_complete_rows(BY_TIME.scan(candles, *feature_steps())).select(
        *FEATURE_COLUMNS, *extra_columns
    )
