"""Partition layouts for stored tables."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.schema import SERIES_KEY
from wickline.session import shuffle_partitions
from wickline.sources.location import Location

# Bucket count for new tables. Defaults to one bucket per four shuffle partitions.
SERIES_BUCKETS_KEY = "spark.wickline.seriesBuckets"
BUCKETS_FROM_SESSION = -1

_TASKS_PER_BUCKET = 4
# Spark's partition directory name for a null or empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Partitioning by ``keys``, then optionally by series hash bucket and by the ``"month"`` or ``"day"`` of ``time``.

    Rows within each file are sorted by series and time.
    """

    keys: Sequence[str]
    time: str = "open_time"
    period: str | None = None
    buckets: int = 0

    def __post_init__(self) -> None:
        if self.period not in (None, "month", "day") or not self.partitions:
            raise ValueError(
                "A layout needs keys, buckets or a period, and a period must be 'month' or 'day'."
            )

    @property
    def derived(self) -> dict[str, str]:
        """The names and types of the derived partition columns, which are not part of the data schema."""
        return ({"bucket": "integer"} if self.buckets else {}) | (
            {"period": "date"} if self.period else {}
        )

    @property
    def partitions(self) -> list[str]:
        """The partition columns."""
        return [*self.keys, *self.derived]

    def for_new_table(self, spark: SparkSession) -> "Layout":
        """Return the layout with its bucket count resolved from the session config, unless already set."""
        if self.buckets != BUCKETS_FROM_SESSION:
            return self
        n_buckets = (
            spark.conf.get(SERIES_BUCKETS_KEY, None)
            or shuffle_partitions(spark) // _TASKS_PER_BUCKET
        )
        return replace(self, buckets=max(int(n_buckets), 1))

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct values of the partition columns that ``df`` contains or that can be derived from it."""
        derived_df = self.with_partitions(df)
        return derived_df.select(
            *(name for name in self.partitions if name in derived_df.columns)
        ).distinct()

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the derived partition columns whose source columns are present in ``df``."""
        columns: dict[str, Column] = {}
        if self.buckets and set(SERIES_KEY) <= set(df.columns):
            # Same hash as Spark's hash partitioning by series, so after a scan each task writes one bucket.
            columns["bucket"] = F.pmod(F.hash(*SERIES_KEY), self.buckets)
        if self.period and self.time in df.columns:
            day = F.col(self.time).cast("date")
            columns["period"] = (
                day if self.period == "day" else F.trunc(day, self.period)
            )
        return df.withColumns(columns)

    def arrange(self, df: DataFrame, clustered: bool) -> DataFrame:
        """Sort rows for writing. Range partitioning lets many tasks write a long series as consecutive files."""
        series_columns = [
            name for name in SERIES_KEY if name in df.columns and name not in self.keys
        ]
        sort_columns = [*self.partitions, *series_columns, self.time]
        df = self.with_partitions(df)
        return (
            df if clustered else df.repartitionByRange(*sort_columns)
        ).sortWithinPartitions(*sort_columns)

    def folders(
        self,
        root: Location,
        columns: Sequence[str],
        partition_values: Collection[tuple[str, ...]],
    ) -> list[str]:
        """List the directories whose ``columns`` match ``partition_values`` (as strings), pruning all others."""
        prefixes = {
            values[:length]
            for values in partition_values
            for length in range(len(columns) + 1)
        }
        matches: list[tuple[Location, tuple[str, ...]]] = [(root, ())]
        for column in self.partitions[: self.partitions.index(columns[-1]) + 1]:
            children = (
                (folder, name, (*prefix, value) if column in columns else prefix)
                for folder, prefix in matches
                for name, value in list_partition_values(folder, column).items()
            )
            matches = [
                (folder / name, prefix)
                for folder, name, prefix in children
                if prefix in prefixes
            ]
        return [folder.path for folder, _ in matches]


def list_partition_values(folder: Location, column: str) -> dict[str, str]:
    """Map the name of each ``column=value`` subdirectory to its partition value as a string."""
    values = {
        name: unquote(name.partition("=")[2]) for name in folder.names(f"{column}=*")
    }
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else value
        for name, value in values.items()
    }


# Partition count does not grow with the symbol count, each series maps to one bucket, and an update rewrites one month.
SERIES_LAYOUT = Layout(
    keys=("timeframe",), period="month", buckets=BUCKETS_FROM_SESSION
)
