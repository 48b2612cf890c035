"""Triple-barrier labels and their diagnostics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.cleaning import clean_csv_months
from wickline.operators.labels import barrier_outcomes, barrier_outcomes_with_times
from wickline.operators.series import BY_TIME
from wickline.plans.backfill import backfill
from wickline.plans.datasets import build_features, build_labels
from wickline.plans.research import ResearchPipeline
from wickline.queries import stages
from wickline.reports import labels, tuning
from wickline.schema import CANDLE_KEY
from wickline.scratch import new_scratch_path
from wickline.sources.inputs import input_path, load_input


def label_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature dataset and return each of its rows with its triple-barrier target."""
    features = build_features(
        spark, input_path(data_dir, "candles"), new_scratch_path(spark, "features")
    )
    return build_labels(
        spark, features.location.path, new_scratch_path(spark, "labels")
    ).read()


def archives_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled dataset from raw archives using the restartable research pipeline."""
    return ResearchPipeline(
        spark, input_path(data_dir, "archives"), new_scratch_path(spark, "research")
    ).labels()


def backfill_and_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store with the older, extracted CSV months and report how much features and labels change."""
    historical_candles = clean_csv_months(
        load_input(spark, data_dir, "csv_lines")
    ).candles
    return backfill(
        historical_candles,
        stages.create_candle_store(spark, data_dir),
        stages.create_label_table(spark, data_dir),
    )


def label_tail(
    spark: SparkSession, data_dir: str, symbols: Iterable[str] | None = None
) -> DataFrame:
    """Write the labelled dataset and return the last 15 rows of each series for manual inspection."""
    return labels.tail(stages.create_label_table(spark, data_dir).read(symbols))


def barrier_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the price rises two ATRs before it falls one ATR, per series."""
    return labels.hit_rates(stages.load_outcomes(spark, data_dir))


def barrier_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon, take-profit price and stop-loss price for each feature row."""
    outcomes = barrier_outcomes(stages.features(spark, data_dir), BY_TIME.numbering())
    return outcomes.select(
        *CANDLE_KEY,
        "row_index",
        "vol_mean",
        "horizon",
        "full_horizon",
        "take_profit",
        "stop_loss"
    )


def first_barrier_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's exit time and price, distinguishing timeouts from incomplete horizons."""
    outcomes = barrier_outcomes_with_times(stages.features(spark, data_dir))
    return outcomes.select(
        *CANDLE_KEY,
        "horizon",
        "target",
        "outcome",
        "rows_held",
        "exit_time",
        "exit_close"
    )


def barrier_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of each series for 24 combinations of barrier distances and horizons."""
    return tuning.barrier_sweep(stages.features(spark, data_dir))


def calibrate_take_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest take-profit multiplier per series at which at most a third of the labels are wins."""
    return tuning.calibrate_take_profit(stages.features(spark, data_dir))


def label_balance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class balance per series and month, with subtotals, to detect label drift before training."""
    return labels.balance_by_month(stages.load_labelled(spark, data_dir))


def time_to_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how quickly the barriers are reached, to validate the horizon lengths."""
    return labels.time_to_touch(stages.load_outcomes(spark, data_dir))


def feature_decile_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution across the exact deciles of each feature."""
    return labels.decile_outcomes(stages.load_outcomes(spark, data_dir))


def labels_across_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels whose horizon spans more time than intended because candles are missing or were dropped."""
    return labels.labels_spanning_gaps(
        stages.features(spark, data_dir), load_input(spark, data_dir, "timeframes")
    )


def intrabar_touch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the labels would differ if highs and lows could trigger the barriers."""
    return labels.intrabar_touches(stages.features(spark, data_dir))


def non_overlapping_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates over non-overlapping labels to avoid double-counting price moves."""
    return labels.non_overlapping_hit_rates(stages.features(spark, data_dir))
