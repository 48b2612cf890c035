"""Shared upstream stages of the queries, built from the candles in a data directory.

Series sizes are computed once here and the block column is passed downstream, so that features, labels
and any later window operations in a report share one shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.indicators import candle_features
from wickline.operators.labels import barrier_outcomes, label_candles
from wickline.operators.series import BY_TIME
from wickline.schema import LABEL_COLUMNS
from wickline.scratch import new_scratch_path
from wickline.sources.inputs import load_input
from wickline.sources.table import Table


def features(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Compute the feature rows for all series, optionally filtered to one timeframe."""
    candles = load_input(spark, data_dir, "candles")
    if timeframe:
        candles = candles.filter(F.col("timeframe") == timeframe)
    return candle_features(BY_TIME.in_blocks(candles))


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows with their barriers, outcome and target."""
    return barrier_outcomes(features(spark, data_dir))


def load_labelled(
    spark: SparkSession, data_dir: str, timeframe: str | None = None
) -> DataFrame:
    """Return the feature rows with their target."""
    return label_candles(features(spark, data_dir, timeframe))


def create_candle_store(spark: SparkSession, data_dir: str) -> Table:
    """Create a candle store populated with the candles in the data directory."""
    store = Table(spark, new_scratch_path(spark, "candles"))
    candles = load_input(spark, data_dir, "candles")
    store.write(candles, clustered=store.lie_together(candles))
    return store


def create_label_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a label table from the candles in a single pass."""
    label_table = Table(spark, new_scratch_path(spark, "labels"))
    label_table.write(
        load_labelled(spark, data_dir).select(*LABEL_COLUMNS), clustered=True
    )
    return label_table
