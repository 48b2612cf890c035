from tests.builders import time_at, frame, log, make_kline_payload, make_candles
from tests.reports.by_hand import assert_rows
from wickline.operators.messages import closed_candles, decode_closing_messages
from wickline.reports import feed


def make_messages_df(spark, *payloads):
    return frame(spark, "feed_messages", log(payloads))


def test_late_messages_compares_against_latest_candle_version(spark):
    closes = [(1, "7"), (1, "7.0"), (1, "8"), (2, "1"), (1, "7"), (0, "1")]
    other_payloads = make_kline_payload("a", time_at(0)), make_kline_payload(
        "A", time_at(0), closed=False
    )
    audit_df = feed.late_messages(
        make_messages_df(
            spark,
            *(make_kline_payload("A", time_at(i), close) for i, close in closes),
            *other_payloads
        )
    )
    expected = [
        (2, time_at(1), time_at(1), "repeat", False),
        (3, time_at(1), time_at(1), "correction", False),
        (5, time_at(1), time_at(2), "correction", True),
        (6, time_at(0), time_at(2), "late", True),
    ]
    assert_rows(audit_df, expected)


def test_unclosed_candles_excludes_candles_with_closing_message(spark):
    updates = [
        make_kline_payload("A", time_at(i), close, closed=False)
        for i, close in [(0, "1"), (2, "4"), (1, "3"), (1, "2")]
    ]
    unclosed_df = feed.unclosed_candles(
        make_messages_df(
            spark,
            make_kline_payload("A", time_at(0)),
            *updates,
            make_kline_payload("B", time_at(9))
        )
    )
    assert_rows(
        unclosed_df,
        [(time_at(1), 2, 5, 2, 10.5, True), (time_at(2), 1, 3, 4, 10.5, False)],
    )


def test_reconcile_compares_as_floats_within_feed_time_range(spark):
    matching_fields = {"o": "5", "h": "6", "l": "4", "v": "10", "V": "6"}
    payloads = [
        make_kline_payload("A", time_at(i), close, **matching_fields)
        for i, close in [(1, "5.00000001"), (3, "5"), (4, "5")]
    ]
    archived_df = frame(
        spark,
        "candles",
        make_candles("A", [5.0, 5.0, 5.0, None]) + make_candles("B", [5.0] * 3),
    )
    expected = [
        (time_at(1), "equal", 0, 5, 5),
        (time_at(2), "archive_only", None, None, 5),
        (time_at(3), "differs", 4, 5, None),
        (time_at(4), "feed_only", None, 5, None),
    ]
    assert_rows(
        feed.reconcile(
            closed_candles(decode_closing_messages(make_messages_df(spark, *payloads))),
            archived_df,
        ),
        expected,
    )
