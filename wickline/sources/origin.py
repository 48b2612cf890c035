"""Track the source candles of a full build so that incremental loads can resume from it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import LookupTable
from wickline.schema import CANDLE_COLUMNS, SERIES_KEY
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table


class Lineage:
    """Tracks a dataset's source candle store, per-series high-water marks at build time, and build settings."""

    def __init__(self, dataset: Table) -> None:
        self._dataset = dataset
        self._file = dataset.location / "_origin.json"

    def note_store(self, store: Table, candles: DataFrame) -> None:
        """Record that the dataset was built from ``candles`` in ``store``."""
        extents = SnapshotStore(store.spark, f"{self._dataset.location.path}/_extents")
        aggregations = F.max("open_time").alias("built_until"), F.count("*").alias(
            "n_built"
        )
        version = extents.write(
            {"ends": candles.groupBy(*SERIES_KEY).agg(*aggregations)}
        )
        self._file.write_json(
            {
                "store": store.location.path,
                "extents": [extents.location.path, version.number],
            }
        )

    def note_dataset(self, source: Table, settings: Mapping) -> None:
        """Record that the dataset was built from another dataset, inheriting its lineage."""
        inherited = Lineage(source)._file.read_json()
        self._file.write_json(inherited and inherited | {"settings": settings})

    def forget(self) -> None:
        """Clear the lineage once the dataset no longer matches the recorded candles."""
        if self._file.exists():
            self._file.write_json(None)

    def candles(self, settings: Mapping | None = None) -> DataFrame:
        """Return the candles that the dataset was built from, excluding any appended to the store since."""
        spark = self._dataset.spark
        path = self._dataset.location.path
        metadata = self._file.read_json()
        if not metadata:
            raise ValueError(
                f"{path} has no state to continue from, and no candle store to derive one from."
            )
        if metadata.get("settings") != settings:
            raise ValueError(
                f"{path} is built with other settings: {metadata.get('settings')}"
            )
        folder, version = metadata["extents"]
        extents = LookupTable(
            SnapshotStore(spark, folder).latest(up_to=version).read("ends"),
            SERIES_KEY,
            stored=True,
        )
        stored_candles = Table(spark, metadata["store"], what="candle store").read()
        source_candles = (
            extents.join(stored_candles)
            .filter("open_time <= built_until")
            .select(*CANDLE_COLUMNS)
        )
        if (
            source_candles.count()
            != extents.table.agg(F.zeroifnull(F.sum("n_built"))).first()[0]
        ):
            raise ValueError(
                f"The history in {metadata['store']} has changed since {path} was built; build it again."
            )
        return source_candles
