"""Change log of rows that have been appended to a table but not yet merged into its partitions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.dedup import descending, keep_first
from wickline.sources.snapshots import Snapshot, SnapshotStore

# An entry is either incremental (_NEXT) or a compaction of all pending changes (_ALL).
_NEXT, _ALL = "next", "all"


@dataclass(frozen=True)
class DedupRule:
    """Deduplicate on ``key``, keeping the first row by ``order``, which maps columns to ``"asc"`` or ``"desc"``.

    Nulls sort last. Descending order is only supported for integer columns.
    """

    key: Sequence[str]
    order: Mapping[str, str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        sort_keys = (
            (F.isnull(c), descending(c) if direction == "desc" else c)
            for c, direction in self.order.items()
        )
        return keep_first(
            rows, self.key, *(sort_key for pair in sort_keys for sort_key in pair)
        )


class ChangeLog:
    """A log of numbered entries in one directory. Rewriting an entry with the same number is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = SnapshotStore(spark, path)
        self._merged_up_to = self._entries.location / "merged.json"

    def waiting(self) -> list[Snapshot]:
        """Return the pending entries that have not been merged into the table, newest first."""
        last_merged = self._merged_up_to.read_json()
        pending = []
        for entry in self._entries.versions():
            if last_merged is not None and entry.number <= last_merged:
                break
            if not pending or entry.number < pending[-1].number:
                pending.append(entry)
            if _ALL in entry.schemas:
                break
        return pending

    def rows(self, entries: Sequence[Snapshot]) -> DataFrame:
        """Read and union one or more entries."""
        dfs = (entry.read(*entry.schemas) for entry in entries)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def add(self, rows: DataFrame, batch_id: int | None) -> None:
        """Append an entry. Batches use even entry numbers, leaving the odd ones for :meth:`condense`."""
        self._entries.write({_NEXT: rows}, None if batch_id is None else 2 * batch_id)

    def condense(self, rows: DataFrame, n_replaced: int) -> None:
        """Compact all pending entries into one, retaining them for active readers until the next cleanup."""
        self._entries.write({_ALL: rows})
        self._entries.prune(keep=n_replaced + 1)

    def mark_merged(self) -> None:
        """Mark the pending entries as merged into the table."""
        if entries := self.waiting():
            self._merged_up_to.write_json(entries[0].number)
            self._entries.prune(keep=len(entries))
