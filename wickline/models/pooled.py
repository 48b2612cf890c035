"""A single boosted-tree model pooled across all series, with grid search and feature ablation.

The series is not a feature, and all series are split at the same timestamps. This prevents leakage from
training on one market's future and testing on a correlated market's past.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.models import boosting, distributed
from wickline.models.trees import BoostingParams
from wickline.operators import folds
from wickline.schema import CANDLE_KEY
from wickline.scratch import materialize

PROBABILITY_COLUMNS = ("p_down", "p_flat", "p_up")
SEARCH_GRID = tuple(
    BoostingParams(n_rounds, max_depth, learning_rate)
    for max_depth, learning_rate, n_rounds in product((3, 5), (0.03, 0.1), (50, 150))
)


def split_by_time(
    labelled_df: DataFrame,
    end_percentiles: Mapping[str, int] | None = None,
    rest: str = "test",
    persist_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return each row's key, features, ``label`` and ``role``. By default the oldest 80% are train, the rest test.

    ``persist_fn`` materialises the rows, since they are read many times.
    """
    features_df = labelled_df.select(
        *CANDLE_KEY, *folds.feature_column_names(labelled_df), folds.class_label()
    )
    return folds.time_split(
        persist_fn(features_df), end_percentiles or {"train": 80}, rest
    )


def fit(
    df: DataFrame, settings: Sequence[BoostingParams] = (boosting.DEFAULT_PARAMS,)
) -> DataFrame:
    """Fit one model per setting on the training rows from :func:`split_by_time`."""
    return distributed.fit(
        df.filter("role = 'train'"), folds.feature_column_names(df), settings
    )


def with_predictions(df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``prediction`` and the three class probabilities, using the first model."""
    probabilities = F.col("by_class")
    return df.withColumn("by_class", _predict_probabilities(models_df)[0]).select(
        *df.columns,
        folds.argmax_class(probabilities).alias("prediction"),
        *(
            probabilities[index].alias(name)
            for index, name in enumerate(PROBABILITY_COLUMNS)
        ),
    )


def compare_settings(df: DataFrame, settings: Sequence[BoostingParams]) -> DataFrame:
    """Return test accuracy per ``setting`` and a majority-training-class baseline; both are null without test rows."""
    models_df = fit(df, settings)
    train_counts = df.filter("role = 'train'").agg(folds.class_counts()).first()[0]
    test_counts_df = (
        df.filter("role = 'test'")
        .select(
            "label",
            F.posexplode(_predict_probabilities(models_df)).alias(
                "setting", "by_class"
            ),
        )
        .withColumn("prediction", folds.argmax_class(F.col("by_class")))
        .groupBy("setting")
        .agg(*folds.prediction_counts())
    )
    return (
        models_df.drop("model")
        .join(test_counts_df, "setting", "left")
        .select(
            "setting",
            F.lit(sum(train_counts)).cast("long").alias("n_train"),
            F.zeroifnull("n_test").alias("n_test"),
            (
                F.get("test_counts", train_counts.index(max(train_counts)))
                / F.col("n_test")
            ).alias("baseline_accuracy"),
            (F.col("test_correct") / F.col("n_test")).alias("accuracy"),
        )
    )


def run_grid_search(
    labelled_df: DataFrame, grid: Sequence[BoostingParams] = SEARCH_GRID
) -> DataFrame:
    """Train on the oldest 60% of the rows and validate on the next 20%, holding out the newest.

    The most accurate setting is flagged as ``chosen``; ties go to the simpler model.
    """
    scores_df = compare_settings(
        split_by_time(labelled_df, {"train": 60, "test": 80}, rest="unused"), grid
    )
    param_names = ("max_depth", "learning_rate", "n_rounds")
    # An unpartitioned window is safe here: there is only one row per setting.
    rank_window = Window.orderBy(F.desc("accuracy"), *param_names)
    return (
        scores_df.select(
            *(
                _lookup_by_setting([getattr(params, name) for params in grid]).alias(
                    name
                )
                for name in param_names
            ),
            "*",
        )
        .drop("setting")
        .withColumnRenamed("n_test", "n_validation")
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def run_feature_ablation(
    labelled_df: DataFrame, params: BoostingParams = boosting.DEFAULT_PARAMS
) -> DataFrame:
    """Return test accuracy with all features and with each one left out, along with the drop in accuracy."""
    feature_cols = folds.feature_column_names(labelled_df)
    scores_df = compare_settings(
        split_by_time(labelled_df),
        [params, *(replace(params, ignored_inputs=(name,)) for name in feature_cols)],
    )
    # An unpartitioned window is safe here: there is only one row per feature, plus one for the full model.
    full_model_accuracy = F.first("accuracy").over(Window.orderBy("setting"))
    accuracy_loss = (full_model_accuracy - F.col("accuracy")).alias("accuracy_loss")
    return scores_df.select(
        _lookup_by_setting(["none", *feature_cols]).alias("left_out"),
        "*",
        accuracy_loss,
    ).drop("setting")


def _lookup_by_setting(values: list) -> Column:
    return F.lit(values)[F.col("setting")]


def _predict_probabilities(models_df: DataFrame) -> Column:
    model_rows = sorted(
        models_df.select("setting", "model").collect(), key=lambda row: row.setting
    )
    return boosting.probabilities([row.model.asDict() for row in model_rows])
