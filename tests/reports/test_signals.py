from datetime import date, timedelta

from tests.builders import time_at, frame, make_inferred_df, make_candles
from tests.reports.by_hand import assert_rows, columns, make_timeframes_df
from wickline.reports import market, signals


def test_ema_crossovers_ignore_initial_state_and_null_closes(spark):
    crossovers_df = signals.ema_crossovers(
        frame(
            spark,
            "candles",
            make_candles("A", [100.0, 100.0, 110.0, None, 10.0, 900.0]),
        )
    )
    assert_rows(
        crossovers_df.drop("ema_50", "ema_200"),
        [(time_at(4), "down", 10), (time_at(5), "up", 900)],
    )


def test_rsi_episodes_use_inclusive_thresholds_and_can_be_adjacent(spark):
    rsi = [70.0, 85.0, 30.0, 30.001, 10.0, 5.0, 69.999, 71.0]
    closes = [1.0, 4.0, 2.0, 2.0, 9.0, 7.0, 1.0, 1.0]
    expected = [
        (time_at(0), time_at(1), "overbought", 2, 85, 3),
        (time_at(2), time_at(2), "oversold", 1, 30, 0),
        (time_at(4), time_at(5), "oversold", 2, 5, -2),
        (time_at(7), time_at(7), "overbought", 1, 71, 0),
    ]
    assert_rows(
        signals.rsi_episodes(
            make_inferred_df(spark, columns(feature_rsi=rsi, close=closes))
        ),
        expected,
    )


def test_cvd_divergences_require_full_lookback_strict_price_extreme_and_gap_above_tolerance(
    spark,
):
    closes = [5.0] * 19 + [6.0, 7.0, 7.0, 8.0, 4.0, 3.0]
    cvd = [100.0] * 19 + [90.0, 95.0, 91.0, 100 - 1e-8, 92.0, 90.0]
    divergences_df = signals.cvd_divergences(
        make_inferred_df(spark, columns(close=closes, feature_cvd=cvd))
    )
    assert_rows(
        divergences_df,
        [(time_at(20), "bearish", 7, 95, 100), (time_at(23), "bullish", 4, 92, 90)],
    )


def test_hourly_context_is_available_from_last_candle_of_the_hour(spark):
    context_df = signals.hourly_context(
        frame(spark, "candles", make_candles("A", [5.0] * 170)),
        make_timeframes_df(spark),
    )
    rows_without_context = [
        (time_at(index), 0, None, None, None, None) for index in range(13, 167)
    ]
    assert_rows(
        context_df,
        rows_without_context
        + [(time_at(index), 0, time_at(156), 0, 5.0, 2) for index in (167, 168, 169)],
    )


def test_daily_order_flow_accumulates_across_days_and_skips_null_volume(spark):
    overrides = [
        {},
        {"taker_buy_base": 9.0},
        {"volume": None},
        {"volume": 0.0, "taker_buy_base": 1.0},
        {"volume": None},
    ]
    candles = make_candles("A", [1.0] * 5, step=timedelta(hours=12))
    rows = [row | override for row, override in zip(candles, overrides, strict=True)]
    expected = [
        (date(2024, 1, 1), 2, 15, 5, 0.75, 10),
        (date(2024, 1, 2), 1, 1, -1, None, 12),
    ]
    assert_rows(signals.daily_order_flow(frame(spark, "candles", rows)), expected)


def test_latest_screen_ties_ranks_at_six_decimals_and_leaves_stale_symbols_unranked(
    spark,
):
    def make_screen_input(symbol, index, ema_distance, close=4.0, timeframe="5m"):
        values = {
            "close": [close],
            "feature_dist_ema_200": [ema_distance],
            "feature_rsi": [50.0],
            "atr": [1.0],
        }
        return columns(symbol, timeframe, index, **values)

    rows = (
        make_screen_input("A", 19, 9.0)
        + make_screen_input("A", 20, 2.0000004)
        + make_screen_input("B", 8, 2.0)
        + make_screen_input("C", 20, 1.0, close=0.0)
    )
    rows += make_screen_input("D", 7, 5.0) + make_screen_input(
        "E", 99, 5.0, timeframe="1h"
    )
    screen_df = market.latest_screen(make_inferred_df(spark, rows)).select(
        "symbol", "atr_percent", "stale", "trend_rank"
    )
    expected = [
        ("A", 25, False, 1),
        ("B", 25, False, 1),
        ("C", None, False, 3),
        ("D", 25, True, None),
    ]
    assert_rows(screen_df, expected, drop=[])


def test_breadth_counts_only_symbols_present_at_each_timestamp(spark):
    def make_breadth_input(symbol, ema_distance, diff, rsi):
        return columns(
            symbol,
            feature_dist_ema_200=ema_distance,
            diff=diff,
            volume_delta=diff,
            feature_rsi=rsi,
        )

    rows = make_breadth_input(
        "A", [1e-9, 1.0], [0.0, 1.0], [10.0, 20.0]
    ) + make_breadth_input("B", [2e-9, 1.0], [1.0, 1.0], [10.0, 50.0])
    rows += make_breadth_input("C", [-1.0], [-1.0], [90.0])
    assert_rows(
        market.breadth(make_inferred_df(spark, rows)),
        [(time_at(0), 3, 1, 1, 1, 1, 10), (time_at(1), 2, 2, 2, 0, 2, 35)],
    )
