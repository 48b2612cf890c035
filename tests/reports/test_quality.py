from datetime import date, datetime, timedelta

from tests.builders import (
    FEBRUARY,
    JANUARY,
    time_at,
    frame,
    make_csv_line,
    make_inferred_df,
    make_candles,
)
from tests.reports.by_hand import assert_rows, columns, make_timeframes_df
from wickline.operators.resample import resample
from wickline.reports import downloads, quality


def make_candles_at(open_times, timeframe="5m"):
    return [
        row
        for open_time in open_times
        for row in make_candles("A", [5.0], timeframe, open_time)
    ]


def test_candle_counts_include_store_only_and_watchlist_only_series(spark):
    candles_df = frame(
        spark, "candles", make_candles("A", [5.0, None, 5.0]) + make_candles("B", [5.0])
    )
    watchlist_df = frame(
        spark, "watchlist", [{"symbol": symbol, "timeframe": "5m"} for symbol in "AAb"]
    )
    expected = [
        ("A", True, 3, 1, time_at(0), time_at(2)),
        ("B", False, 1, 0, time_at(0), time_at(0)),
        ("b", True, 0, 0, None, None),
    ]
    assert_rows(
        quality.candle_counts(candles_df, watchlist_df), expected, drop=["timeframe"]
    )


def test_gap_detected_when_interval_exceeds_step_by_one_microsecond(spark):
    late_time = time_at(5) + timedelta(microseconds=1)
    candles_df = frame(
        spark,
        "candles",
        make_candles_at([time_at(0), time_at(1), time_at(4), late_time])
        + make_candles_at([time_at(0), time_at(99)], "7m"),
    )
    assert_rows(
        quality.gaps(candles_df, make_timeframes_df(spark)),
        [(time_at(1), time_at(4), 2), (time_at(4), late_time, 1)],
    )


def test_monthly_coverage_includes_empty_leap_year_february(spark):
    times = [
        datetime(2024, 1, 31, 22),
        datetime(2024, 1, 31, 23),
        datetime(2024, 3, 1),
        datetime(2024, 3, 2),
    ]
    coverage_df = quality.monthly_coverage(
        frame(spark, "candles", make_candles_at(times, "1h")), make_timeframes_df(spark)
    )
    march = date(2024, 3, 1)
    assert_rows(
        coverage_df,
        [
            (JANUARY, 2, 1, 744, 2 / 744),
            (FEBRUARY, 0, 0, 696, 0),
            (march, 2, 2, 744, 2 / 744),
        ],
    )


def test_integrity_rules_handle_boundary_values_and_nulls(spark):
    overrides = [
        {"high": 5.0, "low": 5.0, "volume": 6.0, "number_of_trades": 0},
        {"open": None, "close": 6.5},
        {"low": 0.0},
        {"high": 3.0},
        {"volume": -1.0},
        {"open_time": time_at(5.2)},
        {"open_time": time_at(6.2), "timeframe": "7m"},
    ]
    rows = [
        row | override
        for row, override in zip(make_candles("A", [5.0] * 7), overrides, strict=True)
    ]
    expected = [
        (1, "null_value"),
        (1, "outside_range"),
        (2, "non_positive_price"),
        (3, "high_below_low"),
    ]
    expected += [
        (3, "outside_range"),
        (4, "negative_amount"),
        (4, "taker_above_volume"),
        (5.2, "off_grid"),
    ]
    violations_df = quality.integrity_violations(
        frame(spark, "candles", rows), make_timeframes_df(spark)
    )
    assert_rows(violations_df, [(time_at(offset), rule) for offset, rule in expected])


def test_spike_must_exceed_eight_atrs_and_reverts_at_half_retracement(spark):
    diffs = [99.0, 8.0, 10.0, -5.0, -20.0, 9.9, 50.0, 9.0]
    atrs = [1.0, 1.0, 1.0, 2.0, 2.0, 0.0, 1.0, 1.0]
    spikes_df = quality.price_spikes(
        make_inferred_df(spark, columns(close=[1.0] * 8, diff=diffs, atr=atrs))
    )
    assert_rows(
        spikes_df,
        [
            (time_at(2), 1, 10, 1, 10, True),
            (time_at(4), 1, -20, 2, 10, False),
            (time_at(7), 1, 9, 1, 9, None),
        ],
    )


def test_dropped_rows_report_first_matching_reason(spark):
    rows = make_candles("A", [5.0] * 14 + [None, 5.0, 5.0]) + make_candles(
        "Z", [0.0] * 14
    )
    warm_up_drops = [(symbol, i, "warm_up") for symbol in "AZ" for i in range(13)]
    other_drops = [
        ("A", 14, "null_input"),
        ("A", 15, "no_previous_close"),
        ("A", 16, "no_atr"),
        ("Z", 13, "zero_ema"),
    ]
    dropped_df = quality.dropped_feature_rows(frame(spark, "candles", rows))
    assert_rows(
        dropped_df, warm_up_drops + other_drops, drop=["timeframe", "open_time"]
    )


def test_resample_skips_nulls_and_flags_complete_buckets(spark):
    rows = make_candles(
        "A", [None, 3.0, 9.0, *[2.0] * 7, 4.0, None, None]
    ) + make_candles("A", [1.0], "1d")
    expected = [
        ("1h", time_at(0), 3, 10, 1, 4, 120, 72, 84, 12, True),
        ("1h", time_at(12), None, None, None, None, 10, 6, 7, 1, False),
        ("1d", time_at(0), 3, 10, 1, 4, 130, 78, 91, 13, False),
    ]
    assert_rows(
        resample(frame(spark, "candles", rows), make_timeframes_df(spark)), expected
    )


def test_duplicates_are_compared_by_parsed_value_not_raw_text(spark):
    lines_by_month = {
        JANUARY: [
            make_csv_line(time_at(2)),
            make_csv_line(time_at(0), "7"),
            make_csv_line(time_at(0), "7.0", unused="x"),
            make_csv_line(time_at(1), ""),
        ],
        FEBRUARY: [make_csv_line(time_at(0), "8"), make_csv_line(time_at(1), "")],
        date(2023, 12, 1): [
            make_csv_line(time_at(0)),
            make_csv_line(time_at(2)),
            "a made-up bad line",
        ],
    }
    series_key = {"symbol": "A", "timeframe": "5m"}
    rows = [
        series_key | {"archive_month": month, "line_no": line_no, "line_text": text}
        for month, lines in lines_by_month.items()
        for line_no, text in enumerate(lines, 1)
    ]
    duplicates_df = downloads.duplicate_candles(frame(spark, "csv_lines", rows))
    assert_rows(
        duplicates_df,
        [(time_at(0), 3, 2, 2, JANUARY, 2), (time_at(1), 2, 2, 1, JANUARY, 4)],
    )


def test_missing_month_action_depends_on_latest_attempt(spark):
    months = [
        {"symbol": "A", "timeframe": "5m", "archive_month": date(2024, month, 1)}
        for month in range(1, 6)
    ]
    attempts = [
        (1, "ok"),
        (1, "failed"),
        (2, "corrupt"),
        (2, "missing"),
        (3, "missing"),
        (3, "empty"),
    ]
    verdicts = [
        months[month_index] | {"fetch_id": fetch_id, "verdict": verdict}
        for fetch_id, (month_index, verdict) in enumerate(attempts)
    ]
    stored_df = frame(spark, "candles", make_candles("A", [1.0]))
    plan_df = downloads.missing_months(
        make_inferred_df(spark, months), make_inferred_df(spark, verdicts), stored_df
    )
    expected = [
        (3, 2, "missing", "skip"),
        (4, 2, "empty", "retry"),
        (5, 0, None, "fetch"),
    ]
    assert_rows(plan_df, [(date(2024, month, 1), *rest) for month, *rest in expected])
