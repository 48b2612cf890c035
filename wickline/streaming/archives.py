"""Streaming ingestion of newly downloaded archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wickline.operators.cleaning import clean_archives
from wickline.schema import CANDLE_COLUMNS, CANDLE_KEY
from wickline.sources.changes import DedupRule
from wickline.sources.layout import Layout
from wickline.sources.table import Table
from wickline.streaming.job import StreamJob


class ArchiveIngestJob(StreamJob):
    """Upserts candles from valid fetches into a store.

    Each stored candle records its fetch ID and archive month, so deduplication keeps the same row as the
    batch ingest regardless of arrival order, and replaying a micro-batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, store: Table) -> None:
        super().__init__(spark, folder)
        self._store = store.combining(
            DedupRule(CANDLE_KEY, {"archive_month": "asc", "fetch_id": "desc"})
        )
        self._dropped = Table(
            spark, f"{folder}/dropped", Layout(keys=["batch_id"], time="archive_month")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._process)

    def read(self) -> DataFrame:
        return self._store.read().drop("archive_month")

    def dropped(self) -> DataFrame:
        """Return the fetches that produced no candles, with the reason each was dropped."""
        return self._dropped.read().drop("batch_id")

    def _process(self, archives: DataFrame, batch_id: int) -> None:
        cleaned = clean_archives(archives)
        self._dropped.write(
            cleaned.dropped.withColumn("batch_id", F.lit(batch_id)), clustered=True
        )
        self._store.append(
            cleaned.candles.select(*CANDLE_COLUMNS, "fetch_id", "archive_month")
        )
