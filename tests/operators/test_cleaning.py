"""Tests for archive cleaning. All CSV lines and archives, including the corrupted ones, are synthetic."""

import pytest

from tests.builders import (
    FEBRUARY,
    time_at,
    make_fetch_record,
    frame,
    make_csv_line,
    millis,
    make_zip_bytes,
)
from wickline.operators.cleaning import clean_archives

VALID_LINE = make_csv_line(time_at(0))
# Case name -> (response body, HTTP status, expected verdict, expected first_fault).
FETCH_CASES = {
    "absent": (None, 404, "missing", None),
    "throttled": ([VALID_LINE], 429, "failed", None),
    "timed out": (None, None, "failed", None),
    "web page": (b"<html>", 200, "corrupt", None),
    "no member": (make_zip_bytes(), 200, "corrupt", None),
    "not UTF-8": (make_zip_bytes(VALID_LINE.encode() + b"\xff"), 200, "corrupt", None),
    "only blank lines": (["", "  "], 200, "empty", None),
    "header": (["open_time,open,high", VALID_LINE], 200, "bad_lines", "time"),
    "microseconds": (
        [VALID_LINE, make_csv_line(millis(time_at(1)) * 1_000)],
        200,
        "bad_lines",
        "time",
    ),
    "text for a price": (
        [VALID_LINE, make_csv_line(time_at(1), "12.5f"), "x"],
        200,
        "bad_lines",
        "number",
    ),
    "no trade count": (
        [make_csv_line(time_at(1), trades="")],
        200,
        "bad_lines",
        "trades",
    ),
    "thirteen fields": ([VALID_LINE + ",0"], 200, "bad_lines", "fields"),
    "text in the unused field": (
        [make_csv_line(time_at(0), unused="révisé")],
        200,
        "ok",
        None,
    ),
    "empty close": ([make_csv_line(time_at(0), "")], 200, "ok", None),
    "second member": (
        make_zip_bytes(make_csv_line(time_at(0), "42283.58"), "junk"),
        200,
        "ok",
        None,
    ),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        make_fetch_record(fetch_id, case[0], name, status=case[1])
        for fetch_id, (name, case) in enumerate(FETCH_CASES.items())
    ]
    result = clean_archives(frame(spark, "archives", rows))
    return [
        {row.symbol: row for row in df.collect()}
        for df in (result.verdicts, result.candles)
    ]


@pytest.mark.parametrize("name", FETCH_CASES)
def test_only_fully_valid_fetches_produce_candles(cleaned, name):
    verdicts, candles = cleaned
    assert (verdicts[name].verdict, verdicts[name].first_fault) == FETCH_CASES[name][2:]
    assert (name in candles) == (verdicts[name].verdict == "ok")


def test_casts_values_to_float32_and_empty_fields_to_null(cleaned):
    _, candles = cleaned
    assert (candles["second member"].open_time, candles["second member"].close) == (
        time_at(0),
        42283.578125,
    )
    assert candles["empty close"].close is None


def test_deduplicates_by_earliest_month_then_latest_retry_then_earliest_line(spark):
    fetches = [
        make_fetch_record(
            1, [make_csv_line(time_at(0), 1), make_csv_line(time_at(1), 1)]
        ),
        make_fetch_record(
            2, [make_csv_line(time_at(1), ""), make_csv_line(time_at(1), 2)]
        ),
        make_fetch_record(
            3,
            [
                make_csv_line(time_at(0), 3),
                make_csv_line(time_at(1), 3),
                make_csv_line(time_at(2), 3),
            ],
            month=FEBRUARY,
        ),
    ]
    candles_df = clean_archives(frame(spark, "archives", fetches)).candles.orderBy(
        "open_time"
    )
    assert [row.close for row in candles_df.collect()] == [1, None, 3]
