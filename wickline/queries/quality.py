"""Data quality checks on the stored candles."""

from pyspark.sql import DataFrame, SparkSession

from wickline.queries import stages
from wickline.reports import quality
from wickline.sources.inputs import load_input


def candle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored candles per series, including configured series that have none."""
    return quality.candle_counts(
        load_input(spark, data_dir, "candles"), load_input(spark, data_dir, "watchlist")
    )


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, which lengthen the time spanned by row-based look-backs and horizons."""
    return quality.gaps(
        load_input(spark, data_dir, "candles"),
        load_input(spark, data_dir, "timeframes"),
    )


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each series for every month in its date range."""
    return quality.monthly_coverage(
        load_input(spark, data_dir, "candles"),
        load_input(spark, data_dir, "timeframes"),
    )


def candle_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored candles that fail validation, with one row per violated rule."""
    return quality.integrity_violations(
        load_input(spark, data_dir, "candles"),
        load_input(spark, data_dir, "timeframes"),
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that jump by more than eight ATRs, which distorts the ATR and triggers false labels."""
    return quality.price_spikes(stages.features(spark, data_dir))


def dropped_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candle that the feature job drops, with the reason."""
    return quality.dropped_feature_rows(load_input(spark, data_dir, "candles"))
