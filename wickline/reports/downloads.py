"""Download reports: duplicate candles and missing months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import month_start
from wickline.operators.cleaning import filter_valid_files, parse_csv_lines
from wickline.operators.joins import LookupTable
from wickline.schema import CANDLE_KEY, CANDLE_VALUE_COLUMNS, MONTH_KEY, SERIES_KEY
from wickline.scratch import checkpoint


def duplicate_candles(csv_lines: DataFrame) -> DataFrame:
    """Find duplicate candles in valid files, with copy, file and version counts and the line deduplication keeps."""
    valid_lines = filter_valid_files(checkpoint(parse_csv_lines(csv_lines)), MONTH_KEY)
    duplicate_keys = (
        valid_lines.groupBy(*CANDLE_KEY)
        .agg(F.count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    source_position = F.struct(
        F.col("archive_month").alias("kept_month"),
        F.col("line_no").alias("kept_line_no"),
    )
    return (
        LookupTable(duplicate_keys, CANDLE_KEY)
        .join(valid_lines, spread_by="line_no")
        .groupBy(*CANDLE_KEY, "n_copies")
        .agg(
            F.count_distinct("archive_month").alias("n_files"),
            F.count_distinct(F.struct(*CANDLE_VALUE_COLUMNS)).alias("n_versions"),
            F.min(source_position).alias("kept"),
        )
        .select(*CANDLE_KEY, "n_copies", "n_files", "n_versions", "kept.*")
    )


def missing_months(
    manifest: DataFrame, fetch_results: DataFrame, candles: DataFrame
) -> DataFrame:
    """Return manifest entries with no successful fetch or stored candle, marked as fetch, retry or skip.

    A month is skipped if its last attempt found no archive, meaning the market did not exist at the time.
    """
    attempts = fetch_results.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.max_by("verdict", "fetch_id").alias("last_verdict"),
        F.count_if(F.col("verdict") == "ok").alias("n_ok"),
    )
    stored_months = candles.select(
        *SERIES_KEY, month_start(F.col("open_time")).alias("archive_month")
    ).distinct()
    last_verdict = F.col("last_verdict")
    action = (
        F.when(last_verdict.isNull(), "fetch")
        .when(last_verdict == "missing", "skip")
        .otherwise("retry")
    )
    return (
        manifest.join(stored_months, list(MONTH_KEY), "left_anti")
        .join(attempts, list(MONTH_KEY), "left")
        .fillna(0, ["n_attempts", "n_ok"])
        .filter("n_ok = 0")
        .select(*MONTH_KEY, "n_attempts", "last_verdict", action.alias("action"))
    )
