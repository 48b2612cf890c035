"""Parse, validate and deduplicate the lines of monthly CSV files into candles.

Files are accepted or rejected as a whole. One malformed line means the month was published or transferred
in a different format, so its other lines may be wrong even if they parse.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import (
    any_of,
    in_float_range,
    parse_decimal,
    parse_integer,
)
from wickline.functions.times import MAX_EPOCH_MILLIS, from_millis
from wickline.operators.dedup import descending, keep_first
from wickline.operators.joins import LookupTable
from wickline.schema import CANDLE_KEY, CANDLE_VALUE_COLUMNS, MEASURE_COLUMNS, MONTH_KEY
from wickline.scratch import checkpoint
from wickline.sources.archives import HTTP_NOT_FOUND, HTTP_OK, is_blank, unpack_archives

# CSV fields in file order. Fields that are not candle columns are not validated.
CSV_FIELDS = (
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "number_of_trades",
    "taker_buy_base",
    "taker_buy_quote",
    "unused",
)


@dataclass(frozen=True)
class CleaningResult:
    """Deduplicated candles with their source file and line, and one validation verdict per file."""

    candles: DataFrame
    verdicts: DataFrame

    @property
    def dropped(self) -> DataFrame:
        """The verdicts of the rejected files, which contributed no candles."""
        return self.verdicts.filter(F.col("verdict") != "ok")


def parse_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text``, replacing it with ``fault`` and the eight candle fields.

    For a malformed line, ``fault`` is ``fields``, ``time``, ``number`` or ``trades`` and all values are
    null. An empty price or volume is null but not a fault. A blank line has a null fault and null values.
    """
    candle_cols = ("open_time", *CANDLE_VALUE_COLUMNS)
    raw_fields = {
        f"_{name}": F.trim(
            F.coalesce(F.get("_fields", CSV_FIELDS.index(name)), F.lit(""))
        )
        for name in candle_cols
    }
    parsed_fields = {
        name: parse_decimal(F.col(f"_{name}"), "float") for name in MEASURE_COLUMNS
    }
    parsed_fields["_millis"] = parse_integer(F.col("_open_time"), "long")
    parsed_fields["number_of_trades"] = parse_integer(F.col("_number_of_trades"), "int")

    millis = F.col("_millis")
    fault = (
        F.when(is_blank(F.col("line_text")), None)
        .when(F.size("_fields") > len(CSV_FIELDS), "fields")
        .when(
            millis.isNull() | ~millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
            "time",
        )
        .when(
            any_of(
                (F.col(f"_{name}") != "") & ~in_float_range(F.col(name))
                for name in MEASURE_COLUMNS
            ),
            "number",
        )
        .when(F.col("number_of_trades").isNull(), "trades")
    )
    is_valid = F.col("fault").isNull()
    return (
        lines_df.withColumn("_fields", F.split("line_text", ",", len(CSV_FIELDS) + 1))
        .withColumns(raw_fields)
        .withColumns(parsed_fields)
        .withColumn("fault", fault)
        .select(
            *lines_df.drop("line_text").columns,
            "fault",
            F.when(is_valid, from_millis(millis)).alias("open_time"),
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in CANDLE_VALUE_COLUMNS
            ),
        )
    )


def classify_fetches(parsed_df: DataFrame) -> DataFrame:
    """Classify each fetch from its parsed lines as missing, failed, corrupt, empty, bad_lines or ok."""
    status = F.col("http_status")
    unreadable = (
        F.when(status == HTTP_NOT_FOUND, "missing")
        .when(~status.eqNullSafe(HTTP_OK), "failed")
        .when(F.count("line_no") == 0, "corrupt")
    )
    return _validate_files(
        parsed_df, ["fetch_id", *MONTH_KEY, "http_status"], unreadable
    ).drop("http_status")


def validate_archives(archives_df: DataFrame) -> DataFrame:
    """Return a verdict for every fetch, with its line counts and first malformed line."""
    return classify_fetches(parse_csv_lines(unpack_archives(archives_df)))


def filter_valid_files(parsed_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return the candle rows of the files that have no malformed lines."""
    invalid_files_df = (
        parsed_df.filter(F.col("fault").isNotNull()).select(*file_key).distinct()
    )
    candles_df = parsed_df.filter(F.col("open_time").isNotNull()).drop("fault")
    return LookupTable(invalid_files_df, file_key).join(
        candles_df, "left_anti", spread_by="line_no"
    )


def fetch_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating candles: earliest month first, then latest retry."""
    return [F.col("archive_month"), descending("fetch_id")]


def clean_archives(archives_df: DataFrame) -> CleaningResult:
    """Unpack, parse, validate and deduplicate downloaded archives. Each archive is unpacked once."""
    parsed_df = checkpoint(parse_csv_lines(unpack_archives(archives_df)))
    valid_df = filter_valid_files(parsed_df.drop("http_status"), ["fetch_id"])
    return CleaningResult(
        keep_first(valid_df, CANDLE_KEY, *fetch_dedup_order(), "line_no"),
        classify_fetches(parsed_df),
    )


def clean_csv_months(lines_df: DataFrame) -> CleaningResult:
    """Parse, validate and deduplicate uncompressed monthly files, keeping the earliest month and line."""
    parsed_df = checkpoint(parse_csv_lines(lines_df))
    candles_df = keep_first(
        filter_valid_files(parsed_df, MONTH_KEY), CANDLE_KEY, "archive_month", "line_no"
    )
    return CleaningResult(
        candles_df, _validate_files(parsed_df, MONTH_KEY, unreadable=F.lit(None))
    )


def _validate_files(
    parsed_df: DataFrame, file_key: Sequence[str], unreadable: Column
) -> DataFrame:
    n_bad = F.count("fault")
    n_lines = n_bad + F.count("open_time")
    content_verdict = (
        F.when(n_lines == 0, "empty").when(n_bad > 0, "bad_lines").otherwise("ok")
    )
    bad_line_no = F.when(F.col("fault").isNotNull(), F.col("line_no"))
    # One minimum per fault type keeps the aggregation buffer numeric; a string buffer would force a sort aggregate.
    first_fault = F.coalesce(
        *(
            F.when(
                F.min(F.when(F.col("fault") == fault, F.col("line_no")))
                == F.min(bad_line_no),
                fault,
            )
            for fault in ("fields", "time", "number", "trades")
        )
    )
    return parsed_df.groupBy(*file_key).agg(
        F.coalesce(unreadable, content_verdict).alias("verdict"),
        n_lines.alias("n_lines"),
        n_bad.alias("n_bad"),
        F.min(bad_line_no).alias("first_bad_line"),
        first_fault.alias("first_fault"),
    )
