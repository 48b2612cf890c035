"""Path and marker file utilities for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory, resolved the same way as by Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names that match a glob pattern. Return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path, glob_filter)
        ]

    def signature(self) -> list[int]:
        """Return the file count, total size and modification time as a cheap fingerprint for change detection."""
        summary = self._fs.getContentSummary(self._path)
        return [
            summary.getFileCount(),
            summary.getLength(),
            self._fs.getFileStatus(self._path).getModificationTime(),
        ]

    def read_json(self) -> Any:
        """Read a JSON marker file. Return ``None`` if it is missing or only partially written."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write a JSON marker file, overwriting any existing one."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A directory created and owned by this instance. This is the only location type that supports deletion."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"Cannot create a new folder at {self.path}.")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._path, True)


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``FileNotFoundError`` if an input path does not exist."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"There is no {description} at {path}.")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the output path equals, contains or is nested under the input path."""
    first, second = sorted(
        Location(spark, path).path.rstrip("/") + "/" for path in (source, target)
    )
    if second.startswith(first):
        raise ValueError(
            f"The output {target} overlaps the input {source}; choose a separate location."
        )
