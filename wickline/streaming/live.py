"""Streaming jobs that extend each symbol's stored history with live candles to compute indicators, labels and signals.

A live candle is accepted only if it is later than all previous candles for its symbol, so the output is
append-only. Messages may be in any order within a micro-batch. If a symbol's messages arrive out of log
order across micro-batches, the job fails rather than produce different results.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickline.models import boosting
from wickline.operators import continuation, messages
from wickline.operators.dedup import keep_first
from wickline.operators.folds import feature_column_names
from wickline.operators.indicators import candle_features
from wickline.operators.labels import DEFAULT_RULE, barrier_prices
from wickline.operators.running import RunningMax
from wickline.operators.series import BY_TIME, SeriesOrdering, ScanStep
from wickline.schema import CANDLE_COLUMNS, CANDLE_KEY, LIVE_TIMEFRAME, SERIES_KEY
from wickline.scratch import checkpoint
from wickline.sources.layout import Layout
from wickline.sources.location import Location
from wickline.sources.snapshots import Snapshot, SnapshotStore
from wickline.sources.table import Table
from wickline.streaming.job import SubscribedJob


def filter_in_order_candles(closing_df: DataFrame) -> DataFrame:
    """Convert closing messages to candles with ``seq``, keeping those that open after all prior ones for their symbol."""
    valid_df = closing_df.filter(F.col("open_time").isNotNull()).fillna(
        0, "number_of_trades"
    )
    deduplicated = checkpoint(
        keep_first(messages.to_store_schema(valid_df, "seq"), CANDLE_KEY, "seq")
    )
    scanned = SeriesOrdering(SERIES_KEY, "seq").scan(
        deduplicated, ScanStep(running={"newest": RunningMax(F.col("open_time"))})
    )
    return scanned.filter("open_time = newest").drop("newest")


class LiveSeriesJob(SubscribedJob):
    """Base class for jobs that compute features for each micro-batch's accepted candles and append derived rows.

    Micro-batch ``n`` starts from the series tails saved as snapshot ``n`` and writes to its own partition.
    Replays are therefore idempotent: they start from the same state and overwrite the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscriptions: DataFrame,
        history: DataFrame,
    ) -> None:
        super().__init__(spark, folder, subscriptions)
        five_minute_candles = history.filter(
            F.col("timeframe") == LIVE_TIMEFRAME
        ).select(*CANDLE_COLUMNS)
        self._history = self.subscribed.join(five_minute_candles, "left_semi")
        self._states = SnapshotStore(spark, f"{folder}/state")
        self._output = Table(spark, f"{folder}/rows", Layout(keys=["batch_id"]))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        self.prepare()
        return self.closing_messages(stream).writeStream.foreachBatch(self._process)

    def read(self) -> DataFrame:
        return self._output.read().drop("batch_id")

    def prepare(self) -> None:
        """Bootstrap the state from the stored history on the first run. Symbols subscribed later warm up on the feed."""
        if self._states.latest() is None:
            self._states.write(self._first_state(BY_TIME.in_blocks(self._history)), 0)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._states.latest(up_to=batch_id)
        if state is None or state.number != batch_id:
            raise RuntimeError(
                f"The state in {self.folder} does not match its checkpoint at batch {batch_id}."
            )
        batch_df = checkpoint(batch_df)
        offsets = self._advance_positions(batch_df, state)
        features = continuation.extend_features(
            state.read("candles"), filter_in_order_candles(batch_df)
        )
        extra_state = self._emit(features.rows, state)
        self._states.write(
            {"candles": features.tail, "positions": offsets, **extra_state},
            batch_id + 1,
        )
        self._states.prune(keep=2)

    def _advance_positions(self, batch_df: DataFrame, state: Snapshot) -> DataFrame:
        """Return each symbol's updated ``last_seq`` offset, raising if a message precedes the saved offset."""
        seq_ranges = batch_df.groupBy("symbol").agg(
            F.min("seq").alias("first"), F.max("seq").alias("last_seq")
        )
        if "positions" not in state.schemas:
            return seq_ranges.drop("first")
        joined = seq_ranges.join(
            state.read("positions").withColumnRenamed("last_seq", "reached"),
            "symbol",
            "full",
        )
        if late_row := joined.filter("first < reached").first():
            raise RuntimeError(
                f"The log's files landed out of order: message {late_row['first']} of {late_row.symbol} came after message "
                f"{late_row.reached}. Start the job in a new folder, without a bound on the first micro-batch."
            )
        return joined.select(
            "symbol", F.greatest("last_seq", "reached").alias("last_seq")
        )

    def _first_state(self, history: DataFrame) -> Mapping[str, DataFrame]:
        return {"candles": continuation.build_candle_tail(history)}

    @abstractmethod
    def _emit(self, features: DataFrame, state: Snapshot) -> Mapping[str, DataFrame]:
        """Write the output for a micro-batch's feature rows, and return any state to save alongside the candle tail."""

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        self._output.write(rows.withColumn("batch_id", F.lit(batch_id)), clustered=True)


class LiveFeaturesJob(LiveSeriesJob):
    """Emits the indicators of every accepted candle."""

    def _emit(self, features: DataFrame, state: Snapshot) -> Mapping[str, DataFrame]:
        indicator_columns = (
            "feature_cvd",
            "ema_200",
            "feature_dist_ema_200",
            "feature_rsi",
            "atr",
        )
        self._write(
            features.select("symbol", "open_time", "seq", "close", *indicator_columns),
            state.number,
        )
        return {}


class LiveLabelsJob(LiveSeriesJob):
    """Emits each label once the feed has delivered its full horizon, including pending labels from the stored history."""

    COLUMNS = ("symbol", "open_time", "horizon", "target", "emitted_seq")

    def _first_state(self, history: DataFrame) -> Mapping[str, DataFrame]:
        return {
            **super()._first_state(history),
            "features": continuation.build_feature_tail(candle_features(history)),
        }

    def _emit(self, features: DataFrame, state: Snapshot) -> Mapping[str, DataFrame]:
        fast = DEFAULT_RULE.fast_horizon
        slow = DEFAULT_RULE.slow_horizon
        lead_seqs = BY_TIME.shifted("seq", fast, "fast_seq"), BY_TIME.shifted(
            "seq", slow, "slow_seq"
        )
        labels = continuation.extend_labels(
            state.read("features"), features, *lead_seqs
        )
        emitted_seq = F.when(F.col("horizon") == fast, F.col("fast_seq")).otherwise(
            F.col("slow_seq")
        )
        matured = labels.rows.filter("full_horizon").withColumn(
            "emitted_seq", emitted_seq
        )
        self._write(matured.select(*self.COLUMNS), state.number)
        return {"features": labels.tail}


class LiveSignalsJob(LiveSeriesJob):
    """Classifies every accepted candle with its symbol's saved model, and adds the barrier prices.

    The job pins the latest model release on its first start and keeps using it across restarts. With
    ``follow_releases`` each micro-batch uses the latest release instead. Every signal records its model
    inputs and ``release`` number for reproducibility.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        subscriptions: DataFrame,
        history: DataFrame,
        models_path: str,
        follow_releases: bool = False,
    ) -> None:
        super().__init__(spark, folder, subscriptions, history)
        self._releases = SnapshotStore(spark, models_path)
        self._follow_releases = follow_releases
        self._pin = Location(spark, f"{folder}/release.json")

    def prepare(self) -> None:
        if self._pin.read_json() is None:
            self._pin.write_json(self._release().number)
        super().prepare()

    def _release(self) -> Snapshot:
        pinned = None if self._follow_releases else self._pin.read_json()
        release = (
            self._releases.latest()
            if pinned is None
            else self._releases.latest(up_to=pinned)
        )
        if release is None:
            raise FileNotFoundError(
                f"There are no saved models at {self._releases.location.path}."
            )
        return release

    def _emit(self, features: DataFrame, state: Snapshot) -> Mapping[str, DataFrame]:
        release = self._release()
        prices = barrier_prices(DEFAULT_RULE.as_struct())
        model_inputs = features.withColumns(prices).select(
            *CANDLE_KEY, "seq", *feature_column_names(features), *prices
        )
        signals = boosting.predict(model_inputs, release.read("models"), SERIES_KEY)
        metadata_columns = {
            "has_model": F.isnotnull("prediction"),
            "release": F.lit(release.number),
        }
        self._write(signals.withColumns(metadata_columns), state.number)
        return {}
