"""What a dataset that grows load by load remembers between loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table


class LoadState:
    """Tracks a dataset's build settings and the tail of each series as of the last committed load."""

    def __init__(self, dataset: Table) -> None:
        self._dataset = dataset
        self._snapshots = SnapshotStore(
            dataset.spark, f"{dataset.location.path}/_state"
        )
        self._started = self._snapshots.location / "started.json"
        self._latest = self._snapshots.latest()
        self.next_load = self._latest.number + 1 if self._latest else 0

    def exists(self) -> bool:
        """Return whether the dataset has incremental load state."""
        return self._snapshots.location.exists()

    def is_missing(self) -> bool:
        """Return whether the dataset was built outside of incremental loads and has no saved tails yet."""
        return (
            self._dataset.exists()
            and self._latest is None
            and not self._started.exists()
        )

    def tail(self, name: str) -> DataFrame | None:
        """Read a saved tail, or return ``None`` if no load has been committed yet."""
        return self._latest.read(name) if self._latest else None

    def require_settings(self, settings: Mapping | None) -> None:
        """Raise ``ValueError`` if the dataset was built with different settings."""
        start_marker = self._started.read_json()
        if start_marker and start_marker["settings"] != settings:
            raise ValueError(
                f"{self._dataset.location.path} is built with other settings: {start_marker['settings']}"
            )

    def begin_load(self, settings: Mapping | None = None) -> bool:
        """Mark the next load as started and return whether it is a retry of an earlier attempt."""
        self.require_settings(settings)
        start_marker = {"load": self.next_load, "settings": settings}
        is_retry = self._started.read_json() == start_marker
        if not is_retry:
            self._started.write_json(start_marker)
        return is_retry

    def save(self, tails: Mapping[str, DataFrame]) -> None:
        """Commit the load by saving its tails."""
        self._latest = self._snapshots.write(tails, self.next_load)
        self.next_load += 1
