"""Completeness and validity checks on the stored candles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.numbers import any_null
from wickline.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    month_start,
    to_micros,
)
from wickline.operators import indicators
from wickline.operators.resample import with_step_seconds
from wickline.operators.series import BY_TIME
from wickline.schema import CANDLE_KEY, CANDLE_VALUE_COLUMNS, PRICE_COLUMNS, SERIES_KEY

SPIKE_THRESHOLD_ATRS = 8.0


def candle_counts(candles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the row counts and time range of every stored or configured series."""
    series_stats = candles.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_candles"),
        F.count_if(any_null(CANDLE_VALUE_COLUMNS)).alias("n_incomplete"),
        F.min("open_time").alias("first_time"),
        F.max("open_time").alias("last_time"),
    )
    watchlist_series = watchlist.select(
        *SERIES_KEY, F.lit(True).alias("on_watchlist")
    ).distinct()
    return watchlist_series.join(series_stats, list(SERIES_KEY), "full").fillna(
        {"on_watchlist": False, "n_candles": 0, "n_incomplete": 0}
    )


def gaps(candles: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Find adjacent candles more than one step apart and count the candles missing between them."""
    with_previous = BY_TIME.scan(
        candles, BY_TIME.shifted("open_time", -1, "last_before")
    )
    elapsed_micros = micros_between(F.col("last_before"), F.col("open_time"))
    step_micros = F.col("step_seconds").cast("long") * MICROS_PER_SECOND
    n_missing = floor_div(elapsed_micros - 1, step_micros)
    return (
        with_step_seconds(with_previous, timeframes)
        .filter(elapsed_micros > step_micros)
        .select(
            *SERIES_KEY,
            "last_before",
            F.col("open_time").alias("first_after"),
            n_missing.alias("n_missing")
        )
    )


def monthly_coverage(candles: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Compare stored and expected candle counts for every month in each series' date range, including empty months."""
    monthly_counts = (
        candles.groupBy(*SERIES_KEY, F.col("open_time").cast("date").alias("day"))
        .count()
        .groupBy(*SERIES_KEY, month_start(F.col("day")).alias("filled_month"))
        .agg(F.sum("count").alias("n_candles"), F.count("*").alias("n_days"))
    )
    # Explode each non-empty month to cover the empty ones after it. A series has few months, so the window is small.
    next_filled_month = F.lead("filled_month").over(
        Window.partitionBy(*SERIES_KEY).orderBy("filled_month")
    )
    month_range = F.sequence("filled_month", "last_empty", F.expr("INTERVAL 1 MONTH"))
    is_filled = F.col("month_start") == F.col("filled_month")
    return (
        monthly_counts.withColumn(
            "last_empty",
            F.coalesce(F.add_months(next_filled_month, -1), "filled_month"),
        )
        .withColumn("month_start", F.explode(month_range))
        .withColumns(
            {
                name: F.when(is_filled, F.col(name)).otherwise(0)
                for name in ("n_candles", "n_days")
            }
        )
        .join(timeframes, "timeframe")
        .withColumn(
            "n_expected",
            floor_div(
                F.dayofmonth(F.last_day("month_start")) * SECONDS_PER_DAY,
                F.col("step_seconds"),
            ),
        )
        .selectExpr(
            *SERIES_KEY,
            "month_start",
            "n_candles",
            "n_days",
            "n_expected",
            "n_candles / n_expected AS coverage"
        )
    )


def integrity_violations(candles: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Return one row per candle and violated rule. A comparison that evaluates to null is not a violation."""
    step_micros = F.col("step_seconds").cast("long") * MICROS_PER_SECOND
    rules = {
        "null_value": any_null(CANDLE_VALUE_COLUMNS),
        "non_positive_price": F.least(*PRICE_COLUMNS) <= 0,
        "high_below_low": F.col("high") < F.col("low"),
        "outside_range": (F.greatest("open", "close") > F.col("high"))
        | (F.least("open", "close") < F.col("low")),
        "negative_amount": F.least("volume", "taker_buy_base", "number_of_trades") < 0,
        "taker_above_volume": F.col("taker_buy_base") > F.col("volume"),
        "off_grid": to_micros(F.col("open_time")) % step_micros != 0,
    }
    violated_rule = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    rule_results = with_step_seconds(candles, timeframes, "left").select(
        *CANDLE_KEY, violated_rule.alias("rule_name")
    )
    return rule_results.filter(F.col("rule_name").isNotNull())


def price_spikes(
    features: DataFrame, min_atrs: float = SPIKE_THRESHOLD_ATRS
) -> DataFrame:
    """Find closes that move more than ``min_atrs`` times the previous ATR, flagging if the next row retraces at least half."""
    with_offsets = BY_TIME.scan(
        features,
        BY_TIME.shifted("atr", -1, "prior_atr"),
        BY_TIME.shifted("diff", 1, "next_diff"),
    )
    abs_change = F.abs("diff")
    prior_atr = F.col("prior_atr")
    is_reverted = -F.signum("diff") * F.col("next_diff") >= abs_change / 2
    return with_offsets.filter(
        (prior_atr > 0) & (abs_change > min_atrs * prior_atr)
    ).select(
        *CANDLE_KEY,
        "close",
        "diff",
        "prior_atr",
        (abs_change / prior_atr).alias("jump"),
        is_reverted.alias("reverted")
    )


def dropped_feature_rows(candles: DataFrame) -> DataFrame:
    """Return the candles excluded from the feature dataset, each with the first matching reason."""
    reason = (
        F.when(F.col("row_index") < indicators.PERIOD - 1, "warm_up")
        .when(any_null(CANDLE_VALUE_COLUMNS), "null_input")
        .when(F.isnull("diff"), "no_previous_close")
        .when(F.isnull("atr"), "no_atr")
        .when(F.col("ema_200") == 0, "zero_ema")
    )
    with_features = BY_TIME.scan(
        candles, BY_TIME.numbering(), *indicators.feature_steps()
    )
    return with_features.select(
        *CANDLE_KEY, "row_index", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
