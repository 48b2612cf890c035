"""Versioned table snapshots for job state, model releases and run reports.

Each version is written to a new directory and becomes visible only once its commit marker exists. Data is never
overwritten, so readers always see a complete version, and a failed write leaves the previous version valid.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline.sources.location import Location, ManagedFolder
from wickline.sources.parquet import parquet_writer

_COMMIT_MARKER = "_complete.json"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Snapshot:
    """A committed version of one or more tables."""

    number: int
    location: Location
    schemas: Mapping[str, dict]

    def read(self, name: str) -> DataFrame:
        """Read the named table from this version."""
        schema = StructType.fromJson(self.schemas[name])
        return self.location.spark.read.schema(schema).parquet(
            f"{self.location.path}/{name}"
        )

    def retire(self) -> None:
        """Invalidate this version's commit marker without deleting its data files."""
        (self.location / _COMMIT_MARKER).write_json(None)


class SnapshotStore:
    """Versioned snapshots stored in one directory. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = Location(spark, path)
        self._written: list[ManagedFolder] = []

    def latest(self, up_to: float = float("inf")) -> Snapshot | None:
        """Return the latest committed version numbered at most ``up_to``, or ``None`` if there is none."""
        return next(self.versions(up_to), None)

    def versions(self, up_to: float = float("inf")) -> Iterator[Snapshot]:
        """Yield the committed versions numbered at most ``up_to``, newest first."""
        matches = filter(
            None, map(_VERSION_FOLDER_PATTERN.fullmatch, self.location.names())
        )
        for number, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            if number <= up_to and (
                schemas := (self.location / f"{name}/{_COMMIT_MARKER}").read_json()
            ):
                yield Snapshot(number, self.location / name, schemas)

    def read(self, name: str) -> DataFrame:
        """Read the named table from the latest version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(
                f"There are no saved {name} at {self.location.path}."
            )
        return latest.read(name)

    def write(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> Snapshot:
        """Write and commit a new snapshot. ``version`` defaults to the next version number."""
        if version is None:
            latest = self.latest()
            version = latest.number + 1 if latest else 0
        folder = ManagedFolder(self.location, f"v{version:08d}-{uuid.uuid4().hex[:8]}")
        for name, df in tables.items():
            parquet_writer(df).parquet(f"{folder.path}/{name}")
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        (folder / _COMMIT_MARKER).write_json(schemas)
        self._written.append(folder)
        return Snapshot(version, folder, schemas)

    def prune(self, keep: int) -> None:
        """Delete all but the last ``keep`` versions written by this instance."""
        while len(self._written) > keep:
            self._written.pop(0).remove()
