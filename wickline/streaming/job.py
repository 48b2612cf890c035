"""Base classes for streaming jobs, covering the job directory, checkpointing and triggers.

Late messages are never dropped, so none of the jobs sets a watermark. State that would then grow
unbounded is kept out of Spark's state store. It is stored in the job's own partitioned table, to which
each micro-batch appends only its own changes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickline.operators import messages


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``folder`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as "10 seconds", or with ``availableNow`` if omitted."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the job's output."""
        self.start(stream).awaitTermination()
        return self.read()


class SubscribedJob(StreamJob):
    """A streaming job over feed messages, with a lookup table of subscribed symbols."""

    def __init__(
        self, spark: SparkSession, folder: str, subscriptions: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.subscribed = messages.subscribed_symbols(subscriptions)

    def closing_messages(self, stream: DataFrame) -> DataFrame:
        """Decode the stream and keep the messages that close a candle for a subscribed symbol."""
        return messages.closing_messages(stream, self.subscribed)
