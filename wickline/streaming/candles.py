"""Streaming jobs that parse the live feed, build candles and upsert them into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.formulas import sell_volume
from wickline.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_interval,
    to_micros,
)
from wickline.operators import messages
from wickline.schema import CANDLE_KEY, INPUT_SCHEMAS, MEASURE_COLUMNS
from wickline.scratch import checkpoint
from wickline.sources.changes import DedupRule
from wickline.sources.layout import Layout
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table
from wickline.streaming.job import SubscribedJob

MESSAGE_COLUMNS = (
    "seq",
    "kind",
    "symbol",
    "subscribed",
    "open_time",
    "event_time",
    *MEASURE_COLUMNS,
    "number_of_trades",
)


class ParsedMessagesJob(SubscribedJob):
    """Decodes every message. Invalid messages keep their raw payload and are quarantined in a separate partition."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        is_invalid = F.col("kind") == "invalid"
        parsed = self.subscribed.join(
            messages.decode(stream), "left", spread_by="seq"
        ).withColumns(
            {
                "subscribed": F.when(~is_invalid, F.isnotnull("subscribed")),
                "payload": F.when(is_invalid, F.col("payload")),
            }
        )
        return (
            parsed.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", f"{self.folder}/messages")
        )

    def read(self) -> DataFrame:
        return self._written().select(*MESSAGE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the invalid messages with their raw payloads."""
        return (
            self._written()
            .filter("kind = 'invalid'")
            .select("seq", "received_at", "payload")
        )

    def _written(self) -> DataFrame:
        empty_df = self.spark.createDataFrame([], INPUT_SCHEMAS["feed_messages"])
        schema = (
            messages.decode(empty_df)
            .withColumn("subscribed", F.lit(True))
            .schema.toNullable()
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/messages")


class LatestCandlesJob(SubscribedJob):
    """Tracks the most recently received closed candle per subscribed symbol, regardless of its open time.

    The state is one row per symbol. Each micro-batch publishes it as a new snapshot, so any process
    can read it while the stream runs.
    """

    _SNAPSHOTS_KEPT = 10

    def __init__(
        self, spark: SparkSession, folder: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, folder, subscriptions)
        self._states = SnapshotStore(spark, f"{folder}/state")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_values = (F.max_by(name, "seq").alias(name) for name in MEASURE_COLUMNS)
        state = self.closing_messages(stream).groupBy("symbol").agg(*latest_values)
        return state.writeStream.outputMode("complete").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        symbols = self.subscribed.table.select("symbol")
        if state := self._states.latest():
            return symbols.join(state.read("candles"), "symbol", "left")
        return symbols.withColumns(
            dict.fromkeys(MEASURE_COLUMNS, F.lit(None).cast("double"))
        )

    def _publish(self, state: DataFrame, batch_id: int) -> None:
        self._states.write({"candles": state}, batch_id)
        self._states.prune(keep=self._SNAPSHOTS_KEPT)


class ClosedCandlesJob(SubscribedJob):
    """Maintains one final candle per symbol and open time, handling duplicate, late and corrected closing messages."""

    def __init__(
        self, spark: SparkSession, folder: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, folder, subscriptions)
        daily_layout = Layout(keys=(), period="day")
        self.candles = Table(
            spark, f"{folder}/candles", daily_layout, combine=messages.latest_versions
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.closing_messages(stream).writeStream.foreachBatch(self._process)

    def read(self) -> DataFrame:
        return self.candles.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.candles.append(messages.closed_candles(batch_df), batch_id)


class RollingOrderFlowJob(ClosedCandlesJob):
    """Aggregates buy and sell volume per symbol over one-hour windows that slide every 15 minutes.

    A correction can lower a window's high, which a running aggregate cannot retract, so the windows
    affected by a micro-batch are recomputed from the final candles.
    """

    WINDOW_SECONDS = SECONDS_PER_HOUR
    SLIDE_SECONDS = 15 * SECONDS_PER_MINUTE
    _KEY = ("symbol", "window_start")

    def __init__(
        self, spark: SparkSession, folder: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, folder, subscriptions)
        daily_layout = Layout(keys=(), time="window_start", period="day")
        self._windows = Table(
            spark,
            f"{folder}/windows",
            daily_layout,
            combine=DedupRule(self._KEY, {"batch_id": "desc"}),
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("batch_id")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.filter(F.col("open_time").isNotNull()))
        super()._process(batch_df, batch_id)
        time = F.col("open_time")
        window_length = seconds_interval(self.WINDOW_SECONDS)
        time_bounds = batch_df.select(
            F.explode(F.array(time - window_length, time + window_length)).alias(
                "open_time"
            )
        )
        min_micros, max_micros = time_bounds.agg(
            F.min(to_micros(time)), F.max(to_micros(time))
        ).first()
        window = F.window(
            time, f"{self.WINDOW_SECONDS} seconds", f"{self.SLIDE_SECONDS} seconds"
        )
        affected_windows = batch_df.select(
            "symbol", window["start"].alias("window_start")
        ).distinct()
        order_flow = (
            self.candles.read_partitions_of(time_bounds)
            .filter(to_micros(time).between(min_micros, max_micros))
            .groupBy("symbol", window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("n_candles"),
                F.sum("taker_buy_base").alias("buy_volume"),
                F.sum(sell_volume()).alias("sell_volume"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.max_by("close", time).alias("close"),
            )
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        self._windows.append(
            order_flow.join(affected_windows, list(self._KEY), "left_semi"), batch_id
        )


class StoreUpsertJob(SubscribedJob):
    """Upserts closed candles into the candle store. ``last_seq`` marks the rows that came from the feed."""

    def __init__(
        self, spark: SparkSession, folder: str, subscriptions: DataFrame, store: Table
    ) -> None:
        super().__init__(spark, folder, subscriptions)
        self._store = store.combining(DedupRule(CANDLE_KEY, {"last_seq": "desc"}))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_messages = self.closing_messages(stream).filter(
            F.col("number_of_trades").isNotNull()
        )
        return valid_messages.writeStream.foreachBatch(self._process)

    def read(self) -> DataFrame:
        return self._store.read()

    def _process(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._store.append(
            messages.to_store_schema(messages.closed_candles(batch_df), "last_seq")
        )
