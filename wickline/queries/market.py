"""Cross-market queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.queries import stages
from wickline.reports import market
from wickline.schema import LIVE_TIMEFRAME
from wickline.sources.inputs import load_input


def latest_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all active markets by their latest indicators."""
    return market.latest_screen(stages.features(spark, data_dir, LIVE_TIMEFRAME))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trend and momentum across all markets for each five-minute timestamp."""
    return market.breadth(stages.features(spark, data_dir, LIVE_TIMEFRAME))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find market pairs with correlated returns, whose signals are therefore not independent."""
    return market.correlated_pairs(load_input(spark, data_dir, "candles"))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group markets into connected components linked by strongly correlated returns."""
    return market.correlation_groups(
        load_input(spark, data_dir, "candles"), correlated_pairs(spark, data_dir)
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each feature across all markets."""
    return market.feature_quantiles(stages.features(spark, data_dir))


def active_symbols_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of markets traded per day and over the trailing 30 days, to show listings and delistings."""
    return market.active_symbols(load_input(spark, data_dir, "candles"))
