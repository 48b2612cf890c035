"""Start, stop and check the status of a streaming job from separate processes.

The processes share only the job's directory. The running process writes a status file there and polls for
a stop request that matches its run ID.
"""

import json
import time
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.sources.location import Location

_POLL_SECONDS = 2.0
_PROGRESS_FIELDS = ("batchId", "timestamp", "numInputRows", "processedRowsPerSecond")


class StreamControl:
    """File-based status reporting and stop requests for the streaming job in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._status = Location(spark, f"{folder}/status.json")
        self._stop_request = Location(spark, f"{folder}/stop.json")

    def supervise(
        self, query: StreamingQuery, poll_seconds: float = _POLL_SECONDS
    ) -> None:
        """Publish a running query's status until it finishes, fails or receives a stop request."""
        try:
            while query.isActive and self._stop_request.read_json() != query.runId:
                self._publish(query, "running")
                time.sleep(poll_seconds)
        finally:
            query.stop()
            self._publish(query, "failed" if query.exception() else "stopped")
        query.awaitTermination()

    def status(self) -> dict:
        """Return the last published ``state``, its timestamp, and the progress of the latest micro-batch."""
        status = self._status.read_json()
        if status is None and self._status.exists():
            # Retry once: the file is briefly empty each time it is rewritten.
            time.sleep(_POLL_SECONDS / 2)
            status = self._status.read_json()
        return status or {"state": "never started"}

    def request_stop(self) -> bool:
        """Request that the job stop, and return whether it was running."""
        status = self.status()
        if status["state"] == "running":
            self._stop_request.write_json(status["run"])
        return status["state"] == "running"

    def _publish(self, query: StreamingQuery, state: str) -> None:
        progress = json.loads(query.lastProgress.json) if query.lastProgress else {}
        self._status.write_json(
            {
                "state": state,
                "run": query.runId,
                "as_of": datetime.now(UTC).isoformat(timespec="seconds"),
                "progress": {name: progress.get(name) for name in _PROGRESS_FIELDS},
            }
        )
