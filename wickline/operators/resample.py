"""Resampling of candles to coarser timeframes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_time
from wickline.operators.joins import LookupTable
from wickline.schema import SERIES_KEY

HOURLY = {"1h": SECONDS_PER_HOUR}
HOURLY_AND_DAILY = {**HOURLY, "1d": SECONDS_PER_DAY}


def with_step_seconds(
    df: DataFrame, timeframes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each row's candle duration, ``step_seconds``. By default, rows with an unknown timeframe are dropped."""
    return LookupTable(timeframes, ["timeframe"], stored=True).join(df, how)


def resample(
    candles: DataFrame,
    timeframes: DataFrame,
    intervals: Mapping[str, int] = HOURLY_AND_DAILY,
) -> DataFrame:
    """Aggregate to one candle per series, coarser timeframe in ``intervals`` (name to seconds) and non-empty bucket.

    Null values are skipped. ``complete`` indicates whether the bucket contains all expected candles.
    """
    interval_map = F.create_map(
        *(F.lit(item) for pair in intervals.items() for item in pair)
    )
    bucket_seconds = F.col("bucket_seconds").cast("long")
    return (
        with_step_seconds(candles, timeframes)
        .select("*", F.explode(interval_map).alias("new_timeframe", "bucket_seconds"))
        .filter(F.col("step_seconds") < bucket_seconds)
        .groupBy(
            *SERIES_KEY,
            "new_timeframe",
            floor_time(F.col("open_time"), bucket_seconds).alias("bucket_time")
        )
        .agg(
            F.min_by("open", _open_time_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", _open_time_if_not_null("close")).alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("taker_buy_base").alias("taker_buy_base"),
            F.sum("number_of_trades").alias("number_of_trades"),
            F.count("*").alias("n_candles"),
            (F.sum("step_seconds") == F.max(bucket_seconds)).alias("complete"),
        )
    )


def _open_time_if_not_null(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col("open_time"))
