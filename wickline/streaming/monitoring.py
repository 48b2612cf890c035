"""Streaming jobs that monitor the live feed's message volume, errors, latency and gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    floor_time,
    to_micros,
)
from wickline.operators.messages import decode, lag_millis
from wickline.sources.layout import Layout
from wickline.sources.table import Table
from wickline.streaming.job import StreamJob

_MESSAGE_KINDS = ("closed", "forming", "invalid")


class FeedHealthJob(StreamJob):
    """Computes per-minute feed metrics: message counts by kind, distinct symbols and maximum lag.

    The table stores one row per minute and symbol, which makes the distinct count exact.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        hourly_layout = Layout(keys=["epoch_hour"], time="minute_start")
        self._minutes = Table(
            spark, f"{folder}/minutes", hourly_layout, combine=self._combine
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        received_at = F.col("received_at")
        metrics = decode(stream).select(
            floor_div(
                to_micros(received_at), SECONDS_PER_HOUR * MICROS_PER_SECOND
            ).alias("epoch_hour"),
            floor_time(received_at, SECONDS_PER_MINUTE).alias("minute_start"),
            "symbol",
            *(
                (F.col("kind") == kind).cast("long").alias(f"n_{kind}")
                for kind in _MESSAGE_KINDS
            ),
            lag_millis().alias("max_lag_ms"),
        )
        return metrics.writeStream.foreachBatch(self._process)

    def read(self) -> DataFrame:
        n_messages = F.sum(sum(F.col(f"n_{kind}") for kind in _MESSAGE_KINDS)).alias(
            "n_messages"
        )
        *counts_by_kind, max_lag = self._totals()
        by_minute = self._minutes.read().groupBy("minute_start")
        return by_minute.agg(
            n_messages, *counts_by_kind, F.count("symbol").alias("n_symbols"), max_lag
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._minutes.append(self._combine(batch_df), batch_id)

    def _combine(self, metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("epoch_hour", "minute_start", "symbol").agg(
            *self._totals()
        )

    @staticmethod
    def _totals() -> list[Column]:
        return [
            *(F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in _MESSAGE_KINDS),
            F.max("max_lag_ms").alias("max_lag_ms"),
        ]


class FeedSessionsJob(StreamJob):
    """Sessionizes each symbol's valid messages, starting a new session after a gap of more than ten minutes.

    The table stores each session as one segment per day, so merging changes rewrites only the affected days.
    Segments are merged across midnight on read.
    """

    GAP_SECONDS = 10 * SECONDS_PER_MINUTE

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        daily_layout = Layout(keys=(), time="first_received", period="day")
        self._pieces = Table(
            spark, f"{folder}/sessions", daily_layout, combine=self._fuse_within_days
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        valid_messages = decode(stream).filter("kind != 'invalid'")
        events = valid_messages.select(
            "symbol",
            F.col("received_at").alias("first_received"),
            F.col("received_at").alias("last_received"),
            F.lit(1).alias("n_messages"),
            (F.col("kind") == "closed").cast("int").alias("n_closed"),
        )
        return events.writeStream.foreachBatch(self._process)

    def read(self) -> DataFrame:
        return self._fuse(self._pieces.read(), self._session())

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate into gap-sized buckets, which cannot contain a session break, so even busy symbols sort few rows.
        segments = self._fuse(
            batch_df, floor_time(F.col("first_received"), self.GAP_SECONDS)
        )
        self._pieces.append(segments, batch_id)

    def _fuse_within_days(self, segments: DataFrame) -> DataFrame:
        return self._fuse(
            segments, F.col("first_received").cast("date").alias("day"), self._session()
        )

    def _session(self) -> Column:
        duration = (F.col("last_received") - F.col("first_received")).cast(
            "decimal(17, 6)"
        )
        return F.session_window(
            "first_received", F.make_interval(secs=duration + self.GAP_SECONDS)
        )

    @staticmethod
    def _fuse(segments: DataFrame, *group_by: Column) -> DataFrame:
        agg_funcs = {
            "first_received": F.min,
            "last_received": F.max,
            "n_messages": F.sum,
            "n_closed": F.sum,
        }
        merged = segments.groupBy("symbol", *group_by).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )
        return merged.select("symbol", *agg_funcs)
