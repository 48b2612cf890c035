"""Jobs that ingest data into the candle store.

Every run writes a report of the files it dropped to the store's ``_reports`` folder, because a missing
month silently shifts every row-based indicator after it.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators import cleaning
from wickline.operators.joins import LookupTable
from wickline.schema import CANDLE_COLUMNS, CANDLE_KEY, CANDLE_VALUE_COLUMNS, SERIES_KEY
from wickline.scratch import checkpoint
from wickline.sources import download
from wickline.sources.flat_files import read_flat_files
from wickline.sources.layout import Layout
from wickline.sources.location import require_disjoint_paths
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table

log = logging.getLogger(__name__)

QUARANTINED_VERDICTS = ("corrupt", "empty", "bad_lines")


def download_archives(
    manifest_df: DataFrame, path: str, timeout: float = download.TIMEOUT_SECONDS
) -> DataFrame:
    """Download the manifest entries, append them to the archives table at ``path`` and return this run's rows.

    ``fetch_id`` increases across runs, so a retry takes precedence over earlier attempts.
    """
    archives_table = Table(
        manifest_df.sparkSession, path, Layout(keys=["first_id"], time="fetched_at")
    )
    last_id = (
        archives_table.read().agg(F.max("fetch_id")).first()[0]
        if archives_table.exists()
        else None
    )
    first_id = F.lit((last_id or 0) + 1).cast("long")
    fetch_id = first_id + F.monotonically_increasing_id()
    fetched_df = download.fetch_archives(manifest_df, timeout).select(
        fetch_id.alias("fetch_id"), "*", first_id.alias("first_id")
    )
    archives_table.write(fetched_df, clustered=True)
    return archives_table.read().filter(F.col("first_id") == first_id).drop("first_id")


def quarantine_archives(archives_df: DataFrame, path: str) -> DataFrame:
    """Save and return a validation verdict for every fetch, and quarantine invalid archives with their raw bytes."""
    verdicts_df = checkpoint(cleaning.validate_archives(archives_df))
    invalid_df = verdicts_df.filter(F.col("verdict").isin(*QUARANTINED_VERDICTS))
    payloads_df = archives_df.select("fetch_id", "zip_bytes")
    quarantine_df = LookupTable(invalid_df, ["fetch_id"]).join(
        payloads_df, spread_by=None
    )
    snapshot = SnapshotStore(archives_df.sparkSession, path).write(
        {"verdicts": verdicts_df, "quarantine": quarantine_df}
    )
    return snapshot.read("verdicts")


def ingest_archives(archives_df: DataFrame, store: Table) -> None:
    """Fully overwrite every series in the store that has at least one candle in the archives."""
    _replace_series(cleaning.clean_archives(archives_df), store)


def refresh_store(
    archives_df: DataFrame, store: Table, watchlist_df: DataFrame
) -> DataFrame:
    """Run :func:`ingest_archives` and report on every stored, fetched or configured series.

    ``action`` is replaced, created, kept or no_data. Post-run statistics are read back from the store.
    """
    cleaned = cleaning.clean_archives(archives_df)
    existing_df = store.read() if store.exists() else cleaned.candles.limit(0)
    counts_before_df = checkpoint(
        existing_df.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_before"))
    )
    _replace_series(cleaned, store)

    time_range_aggs = F.min("open_time").alias("first_time"), F.max("open_time").alias(
        "last_time"
    )
    stats_after_df = (
        store.read()
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("n_candles"), *time_range_aggs)
    )
    requested_df = cleaned.verdicts.unionByName(watchlist_df, allowMissingColumns=True)
    write_status_df = requested_df.groupBy(*SERIES_KEY).agg(
        F.bool_or(F.col("verdict") == "ok").alias("written")
    )
    was_written = F.col("written")
    had_rows = F.col("n_before") > 0
    action = (
        F.when(was_written & had_rows, "replaced")
        .when(was_written, "created")
        .when(had_rows, "kept")
        .otherwise("no_data")
    )
    return (
        write_status_df.join(counts_before_df, list(SERIES_KEY), "full")
        .join(stats_after_df, list(SERIES_KEY), "left")
        .fillna(0, ["n_before", "n_candles"])
        .select(
            *SERIES_KEY,
            action.alias("action"),
            "n_before",
            "n_candles",
            "first_time",
            "last_time",
        )
    )


def ingest_csv_months(csv_lines_df: DataFrame, store: Table) -> None:
    """Fully overwrite every series in the store that has at least one candle in the extracted CSV files."""
    _replace_series(cleaning.clean_csv_months(csv_lines_df), store)


def import_flat_files(
    folder: str, store: Table, symbols: Iterable[str] | None = None
) -> None:
    """Overwrite every series in the table that has a file in a flat folder.

    Raw files produce a candle store; processed files produce a dataset for labelling or training.
    """
    require_disjoint_paths(store.spark, folder, store.location.path)
    store.replace(read_flat_files(store.spark, folder, symbols), per=SERIES_KEY)


def merge_archives(archives_df: DataFrame, store: Table) -> DataFrame:
    """Upsert the archives' candles into the store, preserving its history.

    Returns the key of each archived candle and its ``action``: inserted, updated or unchanged. Only
    partitions with changes are rewritten.
    """
    cleaned = cleaning.clean_archives(archives_df)
    save_dropped_files_report(cleaned, store)
    incoming_df = checkpoint(cleaned.candles.select(*CANDLE_COLUMNS))
    values = F.struct(*CANDLE_VALUE_COLUMNS)
    existing_df = (
        store.read_partitions_of(incoming_df)
        if store.exists()
        else incoming_df.limit(0)
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = incoming_df.join(
        existing_df.select(*CANDLE_KEY, values.alias("stored")),
        list(CANDLE_KEY),
        "left",
    )
    actions_df = checkpoint(joined_df.select(*CANDLE_COLUMNS, action.alias("action")))
    store.upsert(
        actions_df.filter(F.col("action") != "unchanged").drop("action"), CANDLE_KEY
    )
    return actions_df.select(*CANDLE_KEY, "action")


def save_dropped_files_report(cleaned: cleaning.CleaningResult, store: Table) -> None:
    """Save the verdicts of the dropped files to the store's ``_reports`` folder, and log their count."""
    report = _report_snapshots(store).write({"dropped": cleaned.dropped})
    if dropped_count := report.read("dropped").count():
        log.warning(
            "Dropped %d monthly files; see %s", dropped_count, report.location.path
        )


def read_dropped_files(store: Table) -> DataFrame:
    """Return the files dropped by the latest ingest into this store, with their verdicts."""
    return _report_snapshots(store).read("dropped")


def _replace_series(cleaned: cleaning.CleaningResult, store: Table) -> None:
    save_dropped_files_report(cleaned, store)
    store.replace(cleaned.candles.select(*CANDLE_COLUMNS), per=SERIES_KEY)


def _report_snapshots(store: Table) -> SnapshotStore:
    return SnapshotStore(store.spark, f"{store.location.path}/_reports")
