"""Queries for the training matrix and the walk-forward folds."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import folds
from wickline.queries import stages
from wickline.reports import folds as fold_reports
from wickline.schema import CANDLE_KEY
from wickline.sources.download import FIRST_MONTH


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and the target class of every labelled row."""
    return folds.training_matrix(stages.load_labelled(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test rows of each series' four sliding folds."""
    folds_df = folds.walk_forward_folds(stages.load_labelled(spark, data_dir))
    return folds_df.select(*CANDLE_KEY, "fold", "fold_role", "row_index", "target")


def calendar_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of calendar-based folds: twelve months of training followed by three of testing."""
    return fold_reports.calendar_fold_sizes(
        stages.load_labelled(spark, data_dir), FIRST_MONTH
    )


def fold_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training labels in each fold that leak information from its test period."""
    return fold_reports.label_leakage(stages.load_outcomes(spark, data_dir))


def majority_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline accuracy of always predicting the majority class."""
    return fold_reports.majority_baseline(stages.load_labelled(spark, data_dir))


def fold_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each feature drifts outside its training range in the test rows."""
    return fold_reports.feature_drift(stages.load_labelled(spark, data_dir))
