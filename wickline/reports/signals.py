"""Signals and summaries derived from the indicators of each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions import formulas
from wickline.functions.numbers import as_double
from wickline.functions.times import SECONDS_PER_HOUR, seconds_interval
from wickline.operators import indicators
from wickline.operators.as_of import as_of_join
from wickline.operators.resample import HOURLY, resample
from wickline.operators.running import RunningSum
from wickline.operators.series import BY_TIME, ScanStep
from wickline.schema import (
    CANDLE_KEY,
    CANDLE_VALUE_COLUMNS,
    LIVE_STEP_SECONDS,
    LIVE_TIMEFRAME,
    SERIES_KEY,
)
from wickline.scratch import checkpoint

# Relative differences below this tolerance are treated as rounding error, not as a signal.
TOLERANCE = 1e-9


def ema_crossovers(
    candles: DataFrame, fast_span: int = 50, slow_span: int = indicators.EMA_SPAN
) -> DataFrame:
    """Find the candles at which the fast EMA crosses the slow EMA."""
    fast_ema = F.col(f"ema_{fast_span}")
    slow_ema = F.col(f"ema_{slow_span}")
    margin = TOLERANCE * F.abs(slow_ema)
    with_direction = (
        BY_TIME.scan(
            BY_TIME.in_blocks(candles),
            indicators.ema(fast_span),
            indicators.ema(slow_span),
        )
        .withColumn(
            "direction",
            F.when(fast_ema - slow_ema > margin, "up").when(
                slow_ema - fast_ema > margin, "down"
            ),
        )
        .filter(F.col("direction").isNotNull())
    )
    with_previous = BY_TIME.scan(
        with_direction, BY_TIME.shifted("direction", -1, "previous_direction")
    )
    return with_previous.filter("direction != previous_direction").select(
        *CANDLE_KEY, "direction", "close", fast_ema, slow_ema
    )


def rsi_episodes(
    features: DataFrame, oversold: float = 30, overbought: float = 70
) -> DataFrame:
    """Find runs of consecutive overbought or oversold rows, with their extreme RSI and price change."""
    rsi = F.col("feature_rsi")
    zone = F.when(rsi >= overbought, "overbought").when(rsi <= oversold, "oversold")
    # Gaps and islands: the running count of rows outside a zone is constant within a run, so it serves as the run ID.
    out_of_zone_counts = {
        f"_not_{name}": RunningSum((~zone.eqNullSafe(name)).cast("long"))
        for name in ("overbought", "oversold")
    }
    episode_id = F.when(rsi >= overbought, F.col("_not_overbought")).otherwise(
        F.col("_not_oversold")
    )
    return (
        BY_TIME.scan(
            features,
            ScanStep(
                [{"rsi_zone": zone, "episode": episode_id}], running=out_of_zone_counts
            ),
        )
        .filter(F.col("rsi_zone").isNotNull())
        .groupBy(*SERIES_KEY, "rsi_zone", "episode")
        .agg(
            F.min("open_time").alias("first_time"),
            F.max("open_time").alias("last_time"),
            F.count("*").alias("n_rows"),
            F.when(F.col("rsi_zone") == "overbought", F.max(rsi))
            .otherwise(F.min(rsi))
            .alias("extreme_rsi"),
            (
                F.max_by(as_double("close"), "open_time")
                - F.min_by(as_double("close"), "open_time")
            ).alias("price_change"),
        )
        .select(
            *SERIES_KEY,
            "first_time",
            "last_time",
            "rsi_zone",
            "n_rows",
            "extreme_rsi",
            "price_change",
        )
    )


def cvd_divergences(features: DataFrame, look_back: int = 20) -> DataFrame:
    """Find new closing highs or lows over ``look_back`` rows that the cumulative volume delta does not confirm."""
    look_back_window = BY_TIME.window.rowsBetween(-look_back, -1)
    close = F.col("close")
    cvd = F.col("feature_cvd")
    prior_cvd = F.col("prior_cvd")
    rolling_stats = {
        "n_earlier": F.count("*").over(look_back_window),
        "new_high": close > F.max(close).over(look_back_window),
        "new_low": close < F.min(close).over(look_back_window),
        "max_cvd": F.max(cvd).over(look_back_window),
        "min_cvd": F.min(cvd).over(look_back_window),
    }
    margin = TOLERANCE * F.abs(prior_cvd)
    is_bearish = F.col("new_high") & (prior_cvd - cvd > margin)
    is_bullish = F.col("new_low") & (cvd - prior_cvd > margin)
    return (
        BY_TIME.scan(
            features,
            ScanStep([rolling_stats], reads=["close", "feature_cvd"], behind=look_back),
        )
        .withColumn(
            "prior_cvd",
            F.when(F.col("new_high"), F.col("max_cvd")).otherwise(F.col("min_cvd")),
        )
        .filter((F.col("n_earlier") == look_back) & (is_bearish | is_bullish))
        .select(
            *CANDLE_KEY,
            F.when(is_bearish, "bearish").otherwise("bullish").alias("divergence"),
            close,
            cvd,
            prior_cvd,
        )
    )


def hourly_context(candles: DataFrame, timeframes: DataFrame) -> DataFrame:
    """As-of join each five-minute feature row to the indicators of the latest hour completed by its close."""
    five_min_candles = candles.filter(F.col("timeframe") == LIVE_TIMEFRAME)
    hourly_candles = resample(five_min_candles, timeframes, HOURLY).select(
        *SERIES_KEY, F.col("bucket_time").alias("open_time"), *CANDLE_VALUE_COLUMNS
    )
    hourly_features = indicators.candle_features(checkpoint(hourly_candles)).select(
        "symbol",
        (
            F.col("open_time") + seconds_interval(SECONDS_PER_HOUR - LIVE_STEP_SECONDS)
        ).alias("open_time"),
        F.col("open_time").alias("hour_time"),
        F.col("feature_rsi").alias("hourly_rsi"),
        F.col("ema_200").alias("hourly_ema_200"),
        F.col("atr").alias("hourly_atr"),
    )
    five_min_features = indicators.candle_features(five_min_candles).select(
        "symbol", "open_time", "feature_rsi"
    )
    return as_of_join(five_min_features, hourly_features, ["symbol"], "open_time")


def daily_order_flow(candles: DataFrame) -> DataFrame:
    """Aggregate taker buy and sell volume per series and day, with the end-of-day cumulative volume delta."""
    delta = formulas.volume_delta()
    daily_totals = (
        candles.filter(delta.isNotNull())
        .groupBy(*SERIES_KEY, F.col("open_time").cast("date").alias("flow_date"))
        .agg(
            F.count("*").alias("n_candles"),
            F.sum("taker_buy_base").alias("buy_volume"),
            F.sum(formulas.sell_volume()).alias("sell_volume"),
            F.try_divide(F.sum("taker_buy_base"), F.sum("volume")).alias("buy_share"),
            F.sum(delta).alias("day_delta"),
        )
    )
    # Each window partition has only one row per calendar day, regardless of how many candles the series has.
    cumulative_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("flow_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_totals.withColumn(
        "closing_cvd", F.sum("day_delta").over(cumulative_window)
    ).drop("day_delta")
