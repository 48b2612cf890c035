from datetime import datetime

from tests.builders import (
    FEBRUARY,
    JANUARY,
    time_at,
    frame,
    make_inferred_df,
    make_candles,
)
from tests.reports.by_hand import (
    assert_rows,
    columns,
    make_timeframes_df,
    make_unit_atr_features,
)
from wickline.operators.labels import BarrierRule
from wickline.reports import folds, labels, tuning

# Row 0 hits take-profit after one row, rows 1 and 2 hit stop-loss after two and one, and row 3 times out. The rest are unfinished.
CLOSES = [100.0, 102.0, 101.5] + [100.5] * 17


def test_class_balance_rolls_up_from_month_to_grand_total(spark):
    rows = (
        columns(target=[1, 1, -1])
        + columns(first=31 * 288, target=[0])
        + columns("B", "1h", target=[0])
    )
    expected = [
        ("month", "5m", "A", JANUARY, 3, 1, 0, 2, 2 / 3),
        ("month", "5m", "A", FEBRUARY, 1, 0, 1, 0, 1),
        ("month", "1h", "B", JANUARY, 1, 0, 1, 0, 1),
        ("series", "5m", "A", None, 4, 1, 1, 2, 0.5),
        ("series", "1h", "B", None, 1, 0, 1, 0, 1),
        ("timeframe", "5m", None, None, 4, 1, 1, 2, 0.5),
        ("timeframe", "1h", None, None, 1, 0, 1, 0, 1),
        ("all", None, None, None, 5, 1, 2, 2, 0.4),
    ]
    assert_rows(
        labels.balance_by_month(make_inferred_df(spark, rows)), expected, drop=[]
    )


def test_time_to_touch_includes_steps_without_touches(spark):
    outcomes = ["take_profit", "stop_loss", "stop_loss", "timeout", "unfinished"]
    rows = columns(
        outcome=outcomes,
        rows_held=[1, 1, 3, 3, None],
        horizon=[3] * 5,
        full_horizon=[True] * 4 + [False],
    )
    expected = [(3, 1, 4, 1, 1, 0.5), (3, 2, 2, 0, 0, 0.5), (3, 3, 2, 0, 1, 0.75)]
    assert_rows(labels.time_to_touch(make_inferred_df(spark, rows)), expected)


def test_values_equal_at_six_decimals_share_a_decile(spark):
    values = [1.0, 1.0000004, 0.9999996, 1.000001, 7.0, -9.0]
    targets = [1, 1, -1, 0, -1, 1]
    rows = columns(feature_x=values, target=targets, full_horizon=[True] * 5 + [False])
    expected = [
        ("feature_x", 1, 3, 1, 0, 2, 1 / 3),
        ("feature_x", 7, 1, 0, 1, 0, 0),
        ("feature_x", 9, 1, 1, 0, 0, -1),
    ]
    assert_rows(labels.decile_outcomes(make_inferred_df(spark, rows)), expected)


def test_labels_spanning_gaps_ignores_subsecond_delays(spark):
    rows = make_unit_atr_features(CLOSES)
    for i, delay_seconds in ((17, 0.9), (18, 1.0), (19, 600.0)):
        rows[i]["open_time"] = time_at(i + delay_seconds / 300)
    gap_labels_df = labels.labels_spanning_gaps(
        make_inferred_df(spark, rows), make_timeframes_df(spark)
    )
    assert_rows(
        gap_labels_df,
        [(time_at(2), 16, -1, 4_800, 4_801), (time_at(3), 16, 0, 4_800, 5_400)],
    )


def test_intrabar_touches_detects_earlier_and_simultaneous_touches(spark):
    rows = make_unit_atr_features(CLOSES)
    rows[1]["low"], rows[2]["high"] = 99.0, 104.0
    expected = [
        (1, "both", 1),
        (-1, "take_profit", 1),
        (-1, "stop_loss", 1),
        (0, "timeout", 1),
    ]
    assert_rows(labels.intrabar_touches(make_inferred_df(spark, rows)), expected)


def test_non_overlapping_trades_start_strictly_after_previous_exit(spark):
    rows = (
        make_unit_atr_features(CLOSES)
        + make_unit_atr_features([1.0] * 17, "flat")
        + make_unit_atr_features([1.0] * 16, "short")
    )
    expected = [
        ("A", 2, 1, 1, 0, time_at(3), 0.5),
        ("flat", 1, 0, 0, 1, time_at(16), None),
    ]
    assert_rows(
        labels.non_overlapping_hit_rates(make_inferred_df(spark, rows)),
        expected,
        drop=["timeframe"],
    )


def test_barrier_sweep_counts_every_row_per_rule(spark):
    rules = [
        BarrierRule(2.0, 1.0, 8, 16),
        BarrierRule(3.0, 2.0, 8, 16),
        BarrierRule(1.0, 0.5, 6, 18),
    ]
    expected = [
        (2, 1, 8, 16, 1, 2, 1, 16),
        (3, 2, 8, 16, 0, 0, 4, 16),
        (1, 0.5, 6, 18, 1, 1, 0, 18),
    ]
    assert_rows(
        tuning.barrier_sweep(
            make_inferred_df(spark, make_unit_atr_features(CLOSES)), rules
        ),
        expected,
    )


def test_ema_span_sweep_correlation_is_null_for_zero_variance(spark):
    # Row 13 equals its EMA and hits take-profit; row 14 is above it and hits stop-loss. Span 3 halves the weights each row.
    candles = make_candles("A", [100.0] * 14 + [200.0] + [100.0] * 16) + make_candles(
        "flat", [100.0] * 31
    )
    ema = 100 + 100 / (2 - 2**-14)
    expected = [
        ("A", 3, 2, (200 - ema) / ema * 100 / 2, -1.0),
        ("flat", 3, 2, 0.0, None),
    ]
    assert_rows(
        tuning.ema_span_sweep(frame(spark, "candles", candles), spans=[3]),
        expected,
        drop=["timeframe"],
    )


def test_calendar_folds_are_start_inclusive_and_end_exclusive(spark):
    times = [
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2025, 1, 1),
        datetime(2026, 1, 1),
    ]
    rows = columns(open_time=times, target=[0, -1, 1, 0])
    expected = [(1, "train", 1, 1, 0, 0, True), (1, "test", 1, 0, 0, 1, True)]
    expected += [(fold, "train", 1, 0, 0, 1, False) for fold in (2, 3, 4)]
    assert_rows(
        folds.calendar_fold_sizes(make_inferred_df(spark, rows), JANUARY), expected
    )


def test_label_leaks_only_when_resolved_in_test_period(spark):
    rows = columns(
        horizon=[2] * 8,
        rows_held=[2, 2, 1, 2, 1, 2, None, None],
        full_horizon=[True] * 6 + [False] * 2,
    )
    expected = [
        (1, time_at(4), 4, 2, 1),
        (2, time_at(5), 4, 2, 2),
        (3, time_at(6), 4, 2, 1),
        (4, time_at(7), 4, 1, 1),
    ]
    assert_rows(folds.label_leakage(make_inferred_df(spark, rows)), expected)


def test_majority_baseline_breaks_ties_by_lowest_class(spark):
    rows = columns(target=[1, 1, 0, 0, 0, -1, -1, 1, 1]) + columns(
        "short", target=[1] * 7
    )
    expected = [
        (1, 1, 1, 1, 1, 0.25),
        (2, 1, 1, 0, 0, 0.25),
        (3, 1, 1, 0, 0, 0.25),
        (4, 0, 1, 0, 0, 0.25),
    ]
    assert_rows(folds.majority_baseline(make_inferred_df(spark, rows)), expected)


def test_drift_ignores_rounding_noise(spark):
    rows = columns(feature_x=[0.0, 2.0, 2.0, 4.0, 4 + 1e-9, 1.0, 3.0, 5.0])
    expected = [
        (1, 0, 4.0, 2.0, 4.0, 1, 0),
        (2, 2, 4.0, 3.0, 1, 1, 1),
        (3, 1, 4.0, 2.75, 3, 1, 0),
    ]
    expected += [(4, 1, 4.0, 3.0, 5, 1, 1)]
    assert_rows(
        folds.feature_drift(make_inferred_df(spark, rows)).drop("feature_name"),
        expected,
    )
