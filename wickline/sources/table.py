"""Partitioned Parquet tables that support overwrites, upserts and appending to a change log.

Rewrites use Spark's dynamic partition overwrite: new files are staged and swapped in when the job
commits, and partitions that receive no rows are left untouched. The swap is not atomic, so a merge goes through
a write-ahead journal that reads consult, and a full overwrite sets an in-progress marker that makes reads fail.
Writes only go to directories created as such a table, and a table supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from itertools import product

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wickline.operators.dedup import overlay
from wickline.operators.joins import LookupTable
from wickline.schema import SERIES_KEY
from wickline.scratch import checkpoint
from wickline.session import configured
from wickline.sources.changes import ChangeLog, DedupRule
from wickline.sources.layout import SERIES_LAYOUT, Layout, list_partition_values
from wickline.sources.location import Location
from wickline.sources.parquet import parquet_writer
from wickline.sources.snapshots import SnapshotStore

MAX_NAMED_PARTITIONS = 20_000
MAX_WAITING_ENTRIES = 32

# Write amplification limit: pending changes are merged once that rewrites at most this many stored rows per change.
_MAX_REWRITE_FACTOR = 4
# A large merge skips the shuffle, unless that would produce more than this many files per partition on average.
_MAX_FILES_PER_PARTITION = 8
_MIN_UNSHUFFLED_ROWS = 100_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Table:
    """A table at ``path``, labeled ``what`` in error messages. An existing table keeps its original layout.

    ``combine`` is only required for :meth:`append`. It merges stored and appended rows into the current
    rows. Its result must not depend on how the input is batched, and it must not move rows between partitions.
    A :class:`DedupRule` is persisted with the table; any other function must also be passed by every reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = SERIES_LAYOUT,
        what: str = "table",
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self._what, self._own_combine = what, combine
        self._layout_file = self.location / "_layout.json"
        self._schema_file = self.location / "_schema.json"
        self._precedence_file = self.location / "_precedence.json"
        self._replacing_file = self.location / "_replacing.json"
        self._journal = SnapshotStore(spark, f"{self.location.path}/_journal")
        self._changes = ChangeLog(spark, f"{self.location.path}/_changes")
        saved_layout = self._layout_file.read_json()
        self.layout = (
            Layout(**saved_layout) if saved_layout else layout.for_new_table(spark)
        )

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self._schema_file.exists()

    def combining(self, combine: Callable[[DataFrame], DataFrame]) -> "Table":
        """Return a new handle to this table that merges appended rows with ``combine``."""
        return Table(self.spark, self.location.path, self.layout, self._what, combine)

    def read(self, symbols: Iterable[str] | None = None) -> DataFrame:
        """Read the rows for ``symbols``, or all rows by default. Also supports plain Parquet written by other tools."""
        if symbols is None:
            return self._current(None)
        symbols, partitions = list(symbols), None
        if self.exists() and self.layout.buckets:
            series_keys = product(
                symbols, list_partition_values(self.location, "timeframe").values()
            )
            candidate_series = self.spark.createDataFrame(
                series_keys, "symbol string, timeframe string"
            )
            partitions = self.layout.partitions_of(candidate_series)
        return self._current(partitions).filter(F.col("symbol").isin(symbols))

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, across all periods if ``rows`` has no time column."""
        return self._current(self.layout.partitions_of(rows) if self.exists() else None)

    def write(self, rows: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions that ``rows`` map to. Columns missing from either side are filled with nulls.

        ``clustered`` skips the shuffle for rows that are already co-located in bounded groups, such as after a scan.
        """
        self.settle()
        self._write(rows, clustered)

    def lie_together(self, rows: DataFrame) -> bool:
        """Return whether ``rows`` is large and clustered enough to write without a shuffle or many small files.

        This evaluates ``rows``, so it should be read directly from files.
        """
        partitioned = self.layout.with_partitions(rows)
        partition = F.struct(*self.layout.partitions)
        files = partitioned.select(
            F.spark_partition_id().alias("task"), partition.alias("partition")
        )
        counts = (
            F.zeroifnull(F.sum("count")),
            F.count("*"),
            F.count_distinct("task"),
            F.count_distinct("partition"),
        )
        n_rows, n_files, n_tasks, n_partitions = (
            files.groupBy("task", "partition").count().agg(*counts).first()
        )
        return (
            n_rows >= _MIN_UNSHUFFLED_ROWS
            and n_files <= n_tasks + _MAX_FILES_PER_PARTITION * n_partitions
        )

    def replace(
        self, rows: DataFrame, per: Sequence[str] = (), clustered: bool = False
    ) -> None:
        """Overwrite the whole table or, with ``per``, only the groups (such as series) present in ``rows``."""
        if not self.exists():
            self._write(rows, clustered)
        elif per:
            rows = checkpoint(rows)
            self._replace_groups(rows.select(*per), rows)
        else:
            self.settle()
            old_files = self._files(rows.schema)
            self._replacing_file.write_json(True)
            self._write(rows, clustered)
            self._save_schema(rows.schema)
            self._empty_partitions(
                self._files(rows.schema).intersect(old_files), rows.schema
            )
            self._replacing_file.write_json(False)

    def clear(self, group_keys: DataFrame) -> None:
        """Delete the rows that match a row of ``group_keys`` on all of its columns."""
        if self.exists() and not group_keys.isEmpty():
            self._replace_groups(
                group_keys, self.spark.createDataFrame([], self._schema())
            )

    def upsert(
        self, changes: DataFrame, key: Sequence[str], clustered: bool = False
    ) -> None:
        """Upsert ``changes``, which must be unique by ``key``, replacing stored rows with the same key.

        The affected partitions are rewritten. ``changes`` is evaluated more than once, so it should be cheap to compute.
        See :meth:`write` for ``clustered``.
        """
        self.settle()
        if self.exists():
            self._swap_in(rows=self._overlaid_with(changes, key))
        else:
            self._write(changes, clustered)

    def append(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Append to the change log at a cost independent of table size. Idempotent for a given ``batch_id``.

        Changes are merged with the stored rows on read. When too many entries are pending they are compacted
        into one, or merged into their partitions if they hold enough rows to justify the rewrite.
        """
        self._recover()
        if not self.exists():
            self._write(changes.limit(0), clustered=True)
        if (
            isinstance(self._own_combine, DedupRule)
            and self._combine().order != self._own_combine.order
        ):
            self.settle()
        if isinstance(self._own_combine, DedupRule) and not self._changes.waiting():
            self._precedence_file.write_json(asdict(self._own_combine))
        self._changes.add(changes, batch_id)

        if len(entries := self._changes.waiting()) > MAX_WAITING_ENTRIES:
            pending = self._changes.rows(entries)
            if (
                self._stored(self.layout.partitions_of(pending)).count()
                <= _MAX_REWRITE_FACTOR * pending.count()
            ):
                self.settle()
            else:
                self._changes.condense(self._combine()(pending), len(entries))

    def settle(self) -> None:
        """Recover any interrupted merge and merge all pending changes, so that the base files contain every row."""
        self._recover()
        if entries := self._changes.waiting():
            self._swap_in(rows=self._combined_with(self._changes.rows(entries)))

    def _current(self, partitions: DataFrame | None) -> DataFrame:
        """Read the given partitions (all if None), with any interrupted merge or pending changes applied."""
        if self._replacing_file.read_json():
            raise RuntimeError(
                f"The {self._what} at {self.location.path} is half replaced; finish or rerun that job."
            )

        def filter_partitions(
            rows: DataFrame, selected: DataFrame | None, how: str = "left_semi"
        ) -> DataFrame:
            if selected is None:
                return rows
            partitioned = self.layout.with_partitions(rows)
            return (
                LookupTable(selected, selected.columns)
                .join(partitioned, how, self.layout.time)
                .select(*rows.columns)
            )

        if merge := self._journal.latest():
            updated = filter_partitions(merge.read("rows"), partitions)
            stale = self.layout.partitions_of(updated)
            stale = (
                stale.union(merge.read("emptied")).distinct()
                if "emptied" in merge.schemas
                else stale
            )
        elif entries := self._changes.waiting():
            changes = filter_partitions(self._changes.rows(entries), partitions)
            updated = self._combined_with(changes)
            stale = self.layout.partitions_of(changes)
        else:
            return self._stored(partitions)
        return updated.unionByName(
            filter_partitions(self._stored(partitions), stale, "left_anti"),
            allowMissingColumns=True,
        )

    def _combine(self) -> Callable[[DataFrame], DataFrame]:
        if saved_rule := self._precedence_file.read_json():
            return DedupRule(**saved_rule)
        if self._own_combine is None:
            raise ValueError(
                f"The {self._what} at {self.location.path} can be read only by the job that keeps it."
            )
        return self._own_combine

    def _combined_with(self, changes: DataFrame) -> DataFrame:
        stored = self._stored(self.layout.partitions_of(changes))
        return self._combine()(changes.unionByName(stored, allowMissingColumns=True))

    def _overlaid_with(self, changes: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the affected partitions after the upsert, joining only stored rows in each series' changed time range."""
        stored = self.read_partitions_of(changes)
        time = self.layout.time
        series_key = [name for name in key if name != time]
        if time not in key or not series_key:
            return overlay(stored, changes, key)
        ranges = LookupTable(
            changes.groupBy(*series_key).agg(
                F.min(time).alias("_first"), F.max(time).alias("_last")
            ),
            series_key,
        )
        joined = ranges.join(stored, "left", time)
        in_range = F.expr(f"(`{time}` BETWEEN _first AND _last) IS TRUE")
        inside, outside = (
            joined.filter(condition).select(*stored.columns)
            for condition in (in_range, ~in_range)
        )
        return overlay(inside, changes, key).unionByName(
            outside, allowMissingColumns=True
        )

    def _replace_groups(self, group_keys: DataFrame, rows: DataFrame) -> None:
        """Rewrite the partitions that contain existing or new rows for the given groups."""
        self.settle()
        layout = self.layout
        group_lookup = LookupTable(group_keys.distinct(), group_keys.columns)
        old_rows = group_lookup.join(
            self.read_partitions_of(group_lookup.table), "left_semi", layout.time
        )
        emptied = checkpoint(layout.partitions_of(old_rows))
        retained_rows = group_lookup.join(
            self._stored(emptied.union(layout.partitions_of(rows))),
            "left_anti",
            layout.time,
        )
        self._swap_in(
            rows=rows.unionByName(retained_rows, allowMissingColumns=True),
            emptied=emptied,
        )

    def _swap_in(self, **tables: DataFrame) -> None:
        """Journal and apply a partition overwrite with ``rows``, clearing ``emptied`` partitions that receive none."""
        self._journal.write(tables)
        self._recover()

    def _recover(self) -> None:
        if merge := self._journal.latest():
            rows = merge.read("rows")
            self._write(rows, clustered=self.lie_together(rows))
            if "emptied" in merge.schemas:
                self._empty_partitions(
                    merge.read("emptied").subtract(self.layout.partitions_of(rows)),
                    rows.schema,
                )
            self._changes.mark_merged()
            merge.retire()
            self._journal.prune(keep=0)

    def _write(self, rows: DataFrame, clustered: bool = False) -> None:
        partitioned, schema = self.layout.arrange(rows, clustered), rows.schema
        if self.exists():
            schema = StructType(
                [
                    *schema,
                    *(
                        field
                        for field in self._schema()
                        if field.name not in schema.names
                    ),
                ]
            )
            self._write_partitions(partitioned)
        elif self._layout_file.read_json():
            failed_write_files = self._files(schema)
            self._write_partitions(partitioned)
            self._empty_partitions(
                self._files(schema).intersect(failed_write_files), schema
            )
        else:
            self._claim_location()
            self._write_partitions(partitioned, "append")
        self._save_schema(schema)

    def _claim_location(self) -> None:
        if self.location.names("[!_.]*"):
            raise ValueError(
                f"{self.location.path} already holds other files; choose an empty location."
            )
        self._layout_file.write_json(asdict(self.layout))

    def _write_partitions(self, rows: DataFrame, mode: str = "overwrite") -> None:
        writer = (
            parquet_writer(rows).mode(mode).option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*self.layout.partitions).parquet(self.location.path)

    def _empty_partitions(self, partitions: DataFrame, schema: StructType) -> None:
        """Overwrite each partition with a null-time tombstone row that reads skip, as Spark cannot write an empty one."""
        tombstones = checkpoint(partitions.select(*self.layout.partitions).distinct())
        nulls = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name not in tombstones.columns
        }
        self._write_partitions(tombstones.withColumns(nulls))

    def _save_schema(self, schema: StructType) -> None:
        schema_json = schema.toNullable().jsonValue()
        if self._schema_file.read_json() != schema_json:
            self._schema_file.write_json(schema_json)

    def _schema(self) -> StructType:
        if saved_schema := self._schema_file.read_json():
            return StructType.fromJson(saved_schema)
        not_found_error = FileNotFoundError(
            f"There is no finished {self._what} at {self.location.path}."
        )
        if not self.location.exists() or (
            self._layout_file.exists() and not self.exists()
        ):
            raise not_found_error
        try:
            inferred = (
                self.spark.read.parquet(self.location.path)
                .drop(*self.layout.derived)
                .schema
            )
        except AnalysisException as error:
            raise not_found_error from error
        # Force series keys to strings: partition type inference would parse the timeframe "1d" as the double 1.0.
        return StructType(
            [
                StructField(f.name, StringType()) if f.name in SERIES_KEY else f
                for f in inferred
            ]
        )

    def _stored(self, partitions: DataFrame | None) -> DataFrame:
        """Read the base files. Small partition sets are read by path to avoid a full listing; larger ones use a semi join."""
        layout, schema = self.layout, self._schema()
        if partitions is None:
            return self._scan(schema).select(*schema.names)
        partitions = partitions.distinct()
        as_strings = partitions.select(
            [F.col(name).cast("string") for name in partitions.columns]
        )
        partition_values = as_strings.take(MAX_NAMED_PARTITIONS + 1)
        if len(partition_values) > MAX_NAMED_PARTITIONS:
            rows = LookupTable(partitions, partitions.columns).join(
                self._scan(schema), "left_semi", layout.time
            )
        else:
            rows = self._scan(
                schema,
                layout.folders(
                    self.location, partitions.columns, set(map(tuple, partition_values))
                ),
            )
        return rows.select(*schema.names)

    def _scan(
        self, schema: StructType, paths: Sequence[str] | None = None
    ) -> DataFrame:
        layout, root = self.layout, self.location.path
        read_schema = StructType(list(schema))
        for name, data_type in layout.derived.items():
            read_schema.add(name, data_type)
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
            for path in ([root] if paths is None else paths)
        ]
        reader = self.spark.read.schema(read_schema).options(
            **({"basePath": root} if paths else {})
        )
        # By default Spark lists files with one task per directory, and the task overhead exceeds the listing cost.
        with configured(
            self.spark,
            {_LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        ):
            rows = reader.parquet(*escaped_paths)
        # Keys are never null, but Spark reads an empty-string partition value back as null.
        string_keys = {
            name: F.coalesce(name, F.lit(""))
            for name in layout.keys
            if schema[name].dataType == StringType()
        }
        return rows.filter(F.col(layout.time).isNotNull()).withColumns(string_keys)

    def _files(self, schema: StructType) -> DataFrame:
        files = self._scan(schema).select(
            *self.layout.partitions, F.input_file_name().alias("file")
        )
        return checkpoint(files.distinct())
