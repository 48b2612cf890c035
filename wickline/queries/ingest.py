"""Queries for downloading, validating and storing candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators import cleaning
from wickline.plans import ingest
from wickline.queries import stages
from wickline.reports import downloads
from wickline.schema import CANDLE_KEY
from wickline.scratch import new_scratch_path
from wickline.sources import archives, download
from wickline.sources.inputs import load_input
from wickline.sources.table import Table


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every monthly archive for 2023 and 2024 that the watchlist requires."""
    return download.build_manifest(load_input(spark, data_dir, "watchlist"))


def unzip_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbered, non-blank lines from the first member of every readable archive."""
    return archives.archive_lines(load_input(spark, data_dir, "archives"))


def parse_candle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every non-blank CSV line into a typed candle, or flag it with its error type."""
    return cleaning.parse_csv_lines(
        load_input(spark, data_dir, "csv_lines").filter(
            ~archives.is_blank(F.col("line_text"))
        )
    )


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation verdict for every download to expose missing months. Invalid archives are quarantined."""
    return ingest.quarantine_archives(
        load_input(spark, data_dir, "archives"), new_scratch_path(spark, "verdicts")
    )


def ingest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned, typed and deduplicated candle store from the downloaded archives."""
    store = Table(spark, new_scratch_path(spark, "candles"))
    ingest.ingest_archives(load_input(spark, data_dir, "archives"), store)
    return store.read()


def ingest_csv_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a candle store from the extracted monthly CSV files, dropping invalid months and duplicate candles."""
    store = Table(spark, new_scratch_path(spark, "candles"))
    ingest.ingest_csv_months(load_input(spark, data_dir, "csv_lines"), store)
    return store.read()


def refresh_candle_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the existing store from the archives and report on each stored, fetched or configured series."""
    store = stages.create_candle_store(spark, data_dir)
    archives_df = load_input(spark, data_dir, "archives")
    return ingest.refresh_store(
        archives_df, store, load_input(spark, data_dir, "watchlist")
    )


def merge_archives_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archives into the store and return every candle with its merge action."""
    store = stages.create_candle_store(spark, data_dir)
    actions_df = ingest.merge_archives(load_input(spark, data_dir, "archives"), store)
    return (
        store.read().join(actions_df, list(CANDLE_KEY), "left").fillna("kept", "action")
    )


def duplicate_candle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate candles in the extracted CSV files, and whether their values conflict."""
    return downloads.duplicate_candles(load_input(spark, data_dir, "csv_lines"))


def missing_months_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured months that are still missing data, and whether to fetch, retry or skip each."""
    verdicts_df = cleaning.validate_archives(load_input(spark, data_dir, "archives"))
    return downloads.missing_months(
        archive_manifest(spark, data_dir),
        verdicts_df,
        load_input(spark, data_dir, "candles"),
    )
