"""Test helper that feeds a file-based streaming source while a test runs."""

from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline.sources.inputs import stream_input
from wickline.streaming.job import StreamJob


class LandingDirectory:
    """A streaming source directory that receives Parquet files one at a time."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self._spark, self._folder = spark, folder
        folder.mkdir()

    def land(self, batch: pa.Table) -> None:
        pq.write_table(batch, self._folder / ".draft")
        (self._folder / ".draft").rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def stream(self, table_name: str = "feed_messages") -> DataFrame:
        return stream_input(self._spark, str(self._folder), table_name)

    def replay(
        self,
        job_factory: Callable[[], StreamJob],
        batches: Sequence[pa.Table],
        table_name="feed_messages",
    ) -> DataFrame:
        """Restart the job for each batch, then delete the last checkpoint commit so Spark reruns that micro-batch."""
        for batch in batches:
            self.land(batch)
            job_factory().start(self.stream(table_name)).awaitTermination()
        job = job_factory()
        for commit_file in Path(job.folder, "checkpoint/commits").glob(
            f"*{len(batches) - 1}*"
        ):
            commit_file.unlink()
        return job.catch_up(self.stream(table_name))
