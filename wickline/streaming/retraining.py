"""Continuous retraining of the live models.

Training runs as a separate stream and shares only the release directory with the scoring job, so
a slow fit never delays a signal: a :class:`~wickline.streaming.live.LiveSignalsJob` that follows releases
keeps using the previous models and loads the new ones in the first micro-batch after they are published.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.times import SECONDS_PER_DAY, seconds_interval
from wickline.models import boosting
from wickline.models.trees import BoostingParams
from wickline.operators import continuation
from wickline.operators.folds import class_label
from wickline.operators.indicators import candle_features
from wickline.operators.joins import LookupTable
from wickline.schema import CANDLE_KEY, INDICATOR_COLUMNS, FEATURE_PREFIX, SERIES_KEY
from wickline.scratch import checkpoint
from wickline.sources.snapshots import Snapshot, SnapshotStore
from wickline.streaming.live import LiveLabelsJob

_MODEL_INPUT_COLUMNS = tuple(
    name for name in INDICATOR_COLUMNS if name.startswith(FEATURE_PREFIX)
)


@dataclass(frozen=True)
class RefreshPolicy:
    """Retrain a symbol's model on its last ``train_days`` of labels once ``min_new_labels`` new labels have matured."""

    min_new_labels: int = 12
    train_days: int = 365
    params: BoostingParams = boosting.DEFAULT_PARAMS


DEFAULT_POLICY = RefreshPolicy()


class ModelRefreshJob(LiveLabelsJob):
    """Accumulates matured labels and publishes retrained models to ``models_path``.

    Release 0 is trained on the stored history. Release ``n + 1`` follows micro-batch ``n``; it contains the
    retrained models plus the unchanged models of all other symbols.
    """

    COLUMNS = (*CANDLE_KEY, *_MODEL_INPUT_COLUMNS, "target")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscriptions: DataFrame,
        history: DataFrame,
        policy: RefreshPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, folder, subscriptions, history)
        self.models_path = f"{folder}/models"
        self._releases = SnapshotStore(spark, self.models_path)
        self._policy = policy

    def read(self) -> DataFrame:
        """Return, per symbol, the release in which its current model was trained and the training set size."""
        return self._releases.read("models").drop("model")

    def _first_state(self, history: DataFrame) -> Mapping[str, DataFrame]:
        labels = continuation.matured_labels(candle_features(history), self.COLUMNS)
        self._write(labels.rows, -1)
        pending_counts = self._refit_due(self._count_labels(-1), 0)
        return {
            "candles": continuation.build_candle_tail(history),
            "features": labels.tail,
            "unlearned": pending_counts,
        }

    def _emit(self, features: DataFrame, state: Snapshot) -> Mapping[str, DataFrame]:
        label_state = super()._emit(features, state)
        label_counts = state.read("unlearned").unionByName(
            self._count_labels(state.number)
        )
        return {
            **label_state,
            "unlearned": self._refit_due(label_counts, state.number + 1),
        }

    def _count_labels(self, batch_id: int) -> DataFrame:
        labels = self._output.read().filter(F.col("batch_id") == batch_id)
        return labels.select(
            *SERIES_KEY,
            F.lit(1).alias("n_labels"),
            F.col("open_time").alias("trained_until"),
        )

    def _refit_due(self, label_counts: DataFrame, release: int) -> DataFrame:
        """Retrain the symbols that have enough new labels, and return the pending label counts of the rest."""
        aggregates = F.sum("n_labels").alias("n_labels"), F.max("trained_until").alias(
            "trained_until"
        )
        pending_counts = checkpoint(label_counts.groupBy(*SERIES_KEY).agg(*aggregates))
        is_due = F.col("n_labels") >= self._policy.min_new_labels
        due_series = LookupTable(
            pending_counts.filter(is_due).drop("n_labels"), SERIES_KEY
        )
        previous_release = self._releases.latest(up_to=release - 1)
        if due_series.size or previous_release is None:
            is_recent = F.col("open_time") > F.col("trained_until") - seconds_interval(
                self._policy.train_days * SECONDS_PER_DAY
            )
            train_df = (
                due_series.join(self._output.read())
                .filter(is_recent)
                .select("*", class_label())
            )
            models = boosting.fit(
                train_df,
                [*SERIES_KEY, "trained_until"],
                _MODEL_INPUT_COLUMNS,
                self._policy.params,
            )
            models = models.select(
                *SERIES_KEY,
                "model",
                F.lit(release).alias("fitted_in"),
                "n_train",
                "trained_until",
            )
            if previous_release:
                models = models.unionByName(
                    previous_release.read("models").join(
                        due_series.table, list(SERIES_KEY), "left_anti"
                    )
                )
            self._releases.write({"models": models}, release)
        return pending_counts.filter(~is_due)
