"""Queries for technical indicators and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import indicators
from wickline.operators.resample import resample
from wickline.operators.series import BY_TIME
from wickline.plans.datasets import build_features
from wickline.queries import stages
from wickline.reports import signals, tuning
from wickline.schema import CANDLE_KEY
from wickline.scratch import new_scratch_path
from wickline.sources.inputs import input_path, load_input


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every complete candle with its order-flow, trend, momentum and volatility indicators."""
    return build_features(
        spark, input_path(data_dir, "candles"), new_scratch_path(spark, "features")
    ).read()


def cumulative_volume_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sum of taker buy volume minus taker sell volume over each series' full history."""
    cvd_df = BY_TIME.scan(
        load_input(spark, data_dir, "candles"), BY_TIME.numbering(), indicators.cvd()
    )
    return cvd_df.select(*CANDLE_KEY, "row_index", "volume_delta", "feature_cvd")


def ema_distance(
    spark: SparkSession, data_dir: str, span: int = indicators.EMA_SPAN
) -> DataFrame:
    """Return each candle's EMA of the close price and its percentage distance from that EMA."""
    ema_df = BY_TIME.scan(load_input(spark, data_dir, "candles"), indicators.ema(span))
    return ema_df.select(*CANDLE_KEY, f"ema_{span}", f"feature_dist_ema_{span}")


def relative_strength_index(
    spark: SparkSession, data_dir: str, period: int = indicators.PERIOD
) -> DataFrame:
    """Return each candle's simple-average RSI, with the underlying gains and losses."""
    rsi_df = BY_TIME.scan(
        load_input(spark, data_dir, "candles"), indicators.rsi(period)
    )
    return rsi_df.select(
        *CANDLE_KEY, "diff", "gain", "loss", "avg_gain", "avg_loss", "feature_rsi"
    )


def average_true_range(
    spark: SparkSession, data_dir: str, period: int = indicators.PERIOD
) -> DataFrame:
    """Return each candle's true range and its simple moving average (ATR), which sets the label barriers."""
    atr_df = BY_TIME.scan(
        load_input(spark, data_dir, "candles"), indicators.atr(period)
    )
    return atr_df.select(*CANDLE_KEY, "true_range", "atr")


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every finer-grained series to hourly and daily candles."""
    return resample(
        load_input(spark, data_dir, "candles"),
        load_input(spark, data_dir, "timeframes"),
    )


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trend changes where the 50-span EMA crosses the 200-span EMA."""
    return signals.ema_crossovers(load_input(spark, data_dir, "candles"))


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a series stayed overbought or oversold."""
    return signals.rsi_episodes(stages.features(spark, data_dir))


def cvd_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new price highs and lows that the cumulative volume delta does not confirm."""
    return signals.cvd_divergences(stages.features(spark, data_dir))


def hourly_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join five-minute feature rows to the indicators of the latest completed hour, without lookahead bias."""
    return signals.hourly_context(
        load_input(spark, data_dir, "candles"),
        load_input(spark, data_dir, "timeframes"),
    )


def daily_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate taker buy and sell volume per series and day."""
    return signals.daily_order_flow(load_input(spark, data_dir, "candles"))


def ema_span_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five EMA spans by how the distance from each EMA relates to the label."""
    return tuning.ema_span_sweep(load_input(spark, data_dir, "candles"))
