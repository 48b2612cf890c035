"""Walk-forward fold diagnostics that do not require a trained model."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators import folds
from wickline.operators.folds import DEFAULT_SPLIT, WalkForwardSplit
from wickline.operators.joins import LookupTable
from wickline.operators.labels import target_counts
from wickline.schema import CANDLE_KEY, FOLD_KEY
from wickline.scratch import checkpoint

_TOLERANCE = 1e-9


def calendar_fold_sizes(labelled: DataFrame, first_month: date) -> DataFrame:
    """Count classes in the train and test sets of each calendar fold. A fold is ``usable`` if both have rows."""
    counts_by_role = (
        folds.calendar_folds(labelled, first_month)
        .groupBy(*FOLD_KEY, "fold_role")
        .agg(*target_counts())
    )
    return counts_by_role.withColumn(
        "usable", F.count("*").over(Window.partitionBy(*FOLD_KEY)) == 2
    )


def label_leakage(
    outcomes: DataFrame, split: WalkForwardSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Count the training labels per fold whose horizon overlaps the test set, and those resolved within it."""

    def count_overlapping(offset_col: str) -> Column:
        return F.count_if(
            _has_fold_role("train")
            & F.col("full_horizon")
            & (F.col(offset_col) >= split.rows_to_test())
        )

    return (
        folds.walk_forward_folds(outcomes, split)
        .groupBy(*FOLD_KEY)
        .agg(
            F.min(F.when(_has_fold_role("test"), F.col("open_time"))).alias(
                "test_start"
            ),
            F.count_if(_has_fold_role("train")).alias("n_train"),
            count_overlapping("horizon").alias("n_reaching"),
            count_overlapping("rows_held").alias("n_leaking"),
        )
    )


def majority_baseline(
    labelled: DataFrame, split: WalkForwardSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute the test accuracy per fold of always predicting the majority training class."""
    majority_class = folds.argmax_class(folds.class_counts(_has_fold_role("train")))
    return (
        folds.walk_forward_folds(labelled, split)
        .select("*", folds.class_label())
        .groupBy(*FOLD_KEY)
        .agg(
            majority_class.alias("majority_label"),
            F.count_if(_has_fold_role("test")).alias("n_test"),
            folds.class_counts(_has_fold_role("test"))[majority_class].alias(
                "n_correct"
            ),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_test"))
        .transform(folds.with_mean_accuracy)
    )


def feature_drift(
    labelled: DataFrame, split: WalkForwardSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Compute the training range per fold and feature, and count the test rows that fall outside it.

    Tree models cannot extrapolate, so they cannot distinguish values beyond the training range.
    """
    feature_cols = folds.feature_column_names(labelled)
    group_key = [*FOLD_KEY, "feature_name"]
    with_parts = checkpoint(
        folds.assign_parts(labelled, split).select(*CANDLE_KEY, "part", *feature_cols)
    )
    unpivoted = split.assign(with_parts).unpivot(
        [*FOLD_KEY, "fold_role", "open_time"], feature_cols, "feature_name", "value"
    )
    train_stats = (
        unpivoted.filter(_has_fold_role("train"))
        .groupBy(*group_key)
        .agg(
            F.min("value").alias("train_min"),
            F.max("value").alias("train_max"),
            F.avg("value").alias("train_mean"),
        )
    )
    margin = _TOLERANCE * F.greatest(F.lit(1.0), F.abs("train_min"), F.abs("train_max"))
    is_out_of_range = (
        F.greatest(
            F.col("train_min") - F.col("value"), F.col("value") - F.col("train_max")
        )
        > margin
    )
    return (
        LookupTable(train_stats, group_key)
        .join(unpivoted.filter(_has_fold_role("test")))
        .groupBy(*train_stats.columns)
        .agg(
            F.avg("value").alias("test_mean"),
            F.count("*").alias("n_test"),
            F.count_if(is_out_of_range).alias("n_outside"),
        )
    )


def _has_fold_role(role: str) -> Column:
    return F.col("fold_role") == role
