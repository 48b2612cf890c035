import pytest

from tests.builders import time_at, make_inferred_df
from tests.comparing import assert_same_rows
from tests.explaining import get_plan_text
from wickline import BarrierRule, barrier_outcomes, label_candles
from wickline.reports import labels, tuning

# Case name -> (overrides by row index, row index to check, expected target).
# Overrides apply to a baseline of 40 rows with close 100, ATR 1 and volume 10.
CASES = {
    "timeout": ({}, 0, 0),
    "take-profit includes equality": ({3: {"close": 102.0}}, 0, 1),
    "stop-loss includes equality": ({3: {"close": 99.0}}, 0, -1),
    "the first touch wins": ({2: {"close": 99.0}, 3: {"close": 105.0}}, 0, -1),
    "highs are ignored": ({3: {"high": 110.0}}, 0, 0),
    "last row of the slow horizon": ({16: {"close": 102.0}}, 0, 1),
    "past the slow horizon": ({17: {"close": 102.0}}, 0, 0),
    "last row of the fast horizon": (
        {19: {"volume": 11.0}, 27: {"close": 102.0}},
        19,
        1,
    ),
    "past the fast horizon": ({19: {"volume": 11.0}, 28: {"close": 102.0}}, 19, 0),
    "volume equal to its mean is slow": ({28: {"close": 102.0}}, 19, 1),
    "no volume mean yet is slow": (
        {18: {"volume": 1_000.0}, 30: {"close": 102.0}},
        18,
        1,
    ),
    "last slow row with a full horizon": ({24: {"close": 102.0}}, 23, 1),
    "the end of the series overrides a touch": ({25: {"close": 102.0}}, 24, 0),
    "a fast row near the end": ({31: {"volume": 11.0}, 32: {"close": 102.0}}, 31, 1),
    "zero ATR favours take-profit": ({0: {"atr": 0.0}}, 0, 1),
}


def make_feature_rows(symbol, overrides):
    base = {
        "symbol": symbol,
        "timeframe": "5m",
        "close": 100.0,
        "high": 100.0,
        "volume": 10.0,
        "atr": 1.0,
    }
    return [base | {"open_time": time_at(i)} | overrides.get(i, {}) for i in range(40)]


@pytest.fixture(scope="module")
def features(spark):
    return make_inferred_df(
        spark,
        [
            row
            for case, (overrides, _, _) in CASES.items()
            for row in make_feature_rows(case, overrides)
        ],
    )


@pytest.fixture(scope="module")
def outcomes(features):
    return {
        (row.symbol, row.open_time): row for row in barrier_outcomes(features).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_barrier_outcomes_match_expected_targets(outcomes, case):
    _, row_index, expected_target = CASES[case]
    assert outcomes[case, time_at(row_index)].target == expected_target


def test_distinguishes_timeout_from_unfinished_outcome(outcomes):
    last_finished = outcomes["timeout", time_at(23)]
    unfinished = outcomes["timeout", time_at(24)]
    assert (
        last_finished.outcome,
        last_finished.rows_held,
        last_finished.exit_close,
    ) == ("timeout", 16, 100)
    assert (unfinished.outcome, unfinished.rows_held, unfinished.exit_close) == (
        "unfinished",
        None,
        None,
    )


def test_labelling_only_adds_or_replaces_target_column(features):
    input_df = features.selectExpr(
        "*", "'mine' AS horizon", "7 AS outcome", "1 AS _position"
    )
    labelled_df = label_candles(input_df)
    assert_same_rows(labelled_df.drop("target"), input_df)
    assert_same_rows(label_candles(labelled_df), labelled_df)


def test_multipliers_scale_barrier_distances(spark):
    features_df = make_inferred_df(
        spark, make_feature_rows("AAA", {1: {"close": 99.0}, 2: {"close": 100.5}})
    )
    labelled_df = label_candles(
        features_df, BarrierRule(pt_multiplier=0.5, sl_multiplier=1.5)
    )
    assert labelled_df.orderBy("open_time").first().target == 1


@pytest.mark.parametrize(
    "settings", [{"pt_multiplier": -1}, {"fast_horizon": 0}, {"fast_horizon": 17}]
)
def test_barrier_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must"):
        BarrierRule(**settings)


def test_calibration_returns_nulls_when_take_profit_is_always_hit(spark):
    features_df = make_inferred_df(
        spark, make_feature_rows("AAA", dict.fromkeys(range(40), {"atr": 0.0}))
    )
    assert tuple(tuning.calibrate_take_profit(features_df).first()) == (
        "AAA",
        "5m",
        24,
        None,
        None,
        None,
        None,
    )


def test_tail_applies_limit_before_shuffle(features):
    assert "row_number(), 15, Partial" in get_plan_text(
        labels.tail(features.selectExpr("*", "0 AS target"))
    )
