"""Model inputs and chronological splits in which training rows always precede test rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.times import month_start, to_micros
from wickline.operators.ranks import rank_distinct_values, value_at
from wickline.operators.series import BY_TIME
from wickline.schema import CANDLE_KEY, FEATURE_PREFIX, SERIES_KEY

CLASSES = (0, 1, 2)


@dataclass(frozen=True)
class WalkForwardSplit:
    """Sliding-window folds: each trains on ``train_parts`` consecutive parts of a series and tests on the next."""

    folds: int = 4
    train_parts: int = 4

    def __post_init__(self) -> None:
        if self.folds < 1 or self.train_parts < 1:
            raise ValueError(
                "A walk-forward split needs at least one fold and one training part."
            )

    def rows_to_test(self) -> Column:
        """Return the offset from each :func:`walk_forward_folds` row to the first test row of its fold."""
        return (F.col("fold") - 1 + self.train_parts) * F.col("part_rows") - F.col(
            "row_index"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``fold`` that uses its ``part``, and add its ``fold_role``."""
        part_offset = F.col("part") - (F.col("fold") - 1)
        return (
            df.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(self.folds))))
            .filter(part_offset.between(0, self.train_parts))
            .withColumn(
                "fold_role",
                F.when(part_offset < self.train_parts, "train").otherwise("test"),
            )
        )


DEFAULT_SPLIT = WalkForwardSplit()


def feature_column_names(df: DataFrame) -> list[str]:
    """Return the names of the model input columns (``feature_*``) in schema order."""
    names = [name for name in df.columns if name.startswith(FEATURE_PREFIX)]
    if not names:
        raise ValueError(
            f"There is no model input: no column name starts with {FEATURE_PREFIX!r}."
        )
    return names


def class_label() -> Column:
    """Return the ``label`` column, which maps targets -1, 0 and 1 to classes 0, 1 and 2."""
    return (F.col("target") + 1).cast("int").alias("label")


def class_counts(condition: Column | None = None) -> Column:
    """Aggregate to an array of row counts per ``label``, optionally filtered by ``condition``."""
    label = F.col("label") if condition is None else F.when(condition, F.col("label"))
    return F.array(*(F.count_if(label == value) for value in CLASSES))


def argmax_class(class_scores: Column) -> Column:
    """Return the class with the highest value in the array. Ties go to the lowest class."""
    return (F.array_position(class_scores, F.array_max(class_scores)) - 1).cast("int")


def prediction_counts() -> list[Column]:
    """Return the prediction aggregates ``n_test``, ``test_counts`` (per class) and ``test_correct``."""
    n_correct = F.count_if(F.col("prediction") == F.col("label"))
    return [
        F.count("*").alias("n_test"),
        class_counts().alias("test_counts"),
        n_correct.alias("test_correct"),
    ]


def with_mean_accuracy(fold_scores: DataFrame) -> DataFrame:
    """Add ``mean_accuracy``, the unweighted mean over the folds of each series."""
    return fold_scores.withColumn(
        "mean_accuracy", F.avg("accuracy").over(Window.partitionBy(*SERIES_KEY))
    )


def training_matrix(labelled: DataFrame) -> DataFrame:
    """Return each labelled row's candle key, index within its series, features and class label."""
    numbered = BY_TIME.scan(labelled, BY_TIME.numbering())
    return numbered.select(
        *CANDLE_KEY, "row_index", *feature_column_names(labelled), class_label()
    )


def assign_parts(
    labelled: DataFrame, split: WalkForwardSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Split each series into parts of ``part_rows`` rows, adding zero-based ``row_index`` and ``part``.

    Series with fewer rows than the number of parts are dropped.
    """
    return (
        BY_TIME.scan(labelled, BY_TIME.numbering())
        .withColumn(
            "part_rows", F.expr(f"series_rows DIV {split.folds + split.train_parts:d}")
        )
        .filter("part_rows > 0")
        .withColumn("part", F.expr("row_index DIV part_rows"))
    )


def walk_forward_folds(
    labelled: DataFrame, split: WalkForwardSplit = DEFAULT_SPLIT
) -> DataFrame:
    """Assign folds over parts of equal row count. Leftover rows at the end of a series are dropped."""
    return split.assign(assign_parts(labelled, split))


def calendar_folds(
    labelled: DataFrame,
    first_month: date,
    part_months: int = 3,
    split: WalkForwardSplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Add ``fold`` and ``fold_role``, using parts of ``part_months`` calendar months starting at ``first_month``."""
    month = month_start(F.col("open_time"))
    month_offset = (
        (F.year(month) - first_month.year) * 12 + F.month(month) - first_month.month
    )
    return split.assign(
        labelled.withColumn("part", F.floor(month_offset / part_months))
    )


def time_split(
    df: DataFrame, end_percentiles: Mapping[str, int], rest: str
) -> DataFrame:
    """Add ``role`` by splitting all series at shared cutoff times, for example ``{"train": 80}, rest="test"``.

    A role's cutoff is the earliest open time such that the given percentage of all rows is at or before it.
    """
    ranked_times = rank_distinct_values(
        df.select(to_micros(F.col("open_time")).alias("tick")), [], "tick"
    )
    cutoffs = ranked_times.agg(
        *(
            value_at("tick", F.expr(f"(n_group * {pct:d} + 99) DIV 100"))
            for pct in end_percentiles.values()
        )
    )
    roles = [
        F.when(to_micros(F.col("open_time")) <= F.lit(cutoff), role)
        for role, cutoff in zip(end_percentiles, cutoffs.first(), strict=True)
    ]
    return df.withColumn("role", F.coalesce(*roles, F.lit(rest)))
