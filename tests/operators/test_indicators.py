from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import time_at, frame, make_candles
from wickline import BY_TIME, candle_features, label_candles
from wickline.operators import indicators
from wickline.operators.blocks import BLOCK_ROWS_CONFIG_KEY
from wickline.schema import FEATURE_COLUMNS, MEASURE_COLUMNS
from wickline.session import configured

INDICATOR_COLUMNS = (
    "feature_cvd",
    "ema_200",
    "feature_dist_ema_200",
    "avg_gain",
    "avg_loss",
    "feature_rsi",
    "atr",
)


@pytest.fixture(scope="module")
def worked(spark):
    candles_with_null = make_candles("holed", [100.0] * 30)
    candles_with_null[20]["close"] = None
    candles = [
        *make_candles("flat", [100.0] * 16),
        *make_candles("ramp", [100.0 + i for i in range(16)]),
        *make_candles("zigzag", [100.0 + 2 * (i % 2) for i in range(16)]),
        *make_candles(
            "sparse", [100.0 + i for i in range(16)], step=timedelta(minutes=50)
        ),
        *make_candles("short", [100.0] * 13),
        *candles_with_null,
    ]
    features_df = candle_features(frame(spark, "candles", reversed(candles)))
    assert tuple(features_df.columns) == FEATURE_COLUMNS
    return {(row.symbol, row.open_time): row for row in features_df.collect()}


@pytest.mark.parametrize(
    ("symbol", "row", "expected"),
    [
        ("flat", 13, (28, 100, 0, 0, 0, 0, 2)),
        ("ramp", 13, (28, 106.662448, 5.941690, 0.928571, 0, 100, 2)),
        ("ramp", 14, (30, 107.186598, 6.356580, 1, 0, 100, 2)),
        ("sparse", 140, (30, 107.186598, 6.356580, 1, 0, 100, 2)),
        ("zigzag", 13, (28, 101.005, 0.985100, 1, 0.857143, 53.846154, 2.928571)),
        ("zigzag", 14, (30, 100.933209, -0.924581, 1, 1, 50, 3)),
    ],
)
def test_indicators_match_known_values(worked, symbol, row, expected):
    assert [
        worked[symbol, time_at(row)][name] for name in INDICATOR_COLUMNS
    ] == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("symbol", "kept"),
    [
        ("short", []),
        ("flat", [13, 14, 15]),
        ("holed", [*range(13, 20), *range(22, 30)]),
    ],
)
def test_drops_warm_up_rows_and_rows_affected_by_null_close(worked, symbol, kept):
    assert sorted(time for name, time in worked if name == symbol) == [
        time_at(i) for i in kept
    ]


@pytest.mark.parametrize("block_rows", [20_000, 1_000_000])
def test_ema_matches_pandas_over_two_years_of_candles(spark, block_rows):
    candles_df = spark.range(210_528).selectExpr(
        "'AAA' AS symbol",
        "'5m' AS timeframe",
        "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 5 MINUTES AS open_time",
        "if(id % 997 = 5, NULL, float(3e38 * (0.6 + 0.3 * sin(id / 700) + 0.05 * sin(id)))) AS close",
    )
    spans = (2, 200, 20_000)
    with configured(spark, {BLOCK_ROWS_CONFIG_KEY: block_rows}):
        result_pdf = (
            BY_TIME.scan(candles_df, *map(indicators.ema, spans))
            .toArrow()
            .sort_by("open_time")
            .to_pandas()
        )
    for span in spans:
        expected = (
            result_pdf.close.astype(float)
            .ewm(span=span, adjust=True)
            .mean()
            .where(result_pdf.close.notna())
        )
        np.testing.assert_allclose(result_pdf[f"ema_{span}"], expected, rtol=1e-12)


def test_rsi_and_atr_periods_are_configurable(spark):
    candles_df = frame(spark, "candles", make_candles("AAA", [10.0, 14.0, 13.0]))
    rows = (
        BY_TIME.scan(candles_df, indicators.rsi(2), indicators.atr(2))
        .orderBy("open_time")
        .collect()
    )
    assert [(row.avg_gain, row.avg_loss, row.atr) for row in rows] == [
        (None, None, None),
        (2, 0, 3.5),
        (2, 0.5, 3.5),
    ]


@pytest.mark.parametrize(
    ("indicator", "length"),
    [(indicators.ema, 1), (indicators.rsi, 0), (indicators.atr, -3)],
)
def test_rejects_invalid_periods(spark, indicator, length):
    with pytest.raises(ValueError, match="at least"):
        indicator(length)


nullable_values = st.sampled_from([*(quarter / 4 for quarter in range(60)), None])


@given(
    st.lists(
        st.fixed_dictionaries(dict.fromkeys(MEASURE_COLUMNS, nullable_values)),
        min_size=40,
        max_size=70,
    ),
    st.randoms(),
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
def test_random_series_and_prefix_match_brute_force(spark, values, rng):
    full_series = [
        candle | overrides
        for candle, overrides in zip(
            make_candles("whole", [0.0] * len(values)), values, strict=True
        )
    ]
    prefix = [candle | {"symbol": "prefix"} for candle in full_series[:30]]
    shuffled = rng.sample(full_series + prefix, len(full_series + prefix))
    result = label_candles(
        candle_features(BY_TIME.in_blocks(frame(spark, "candles", shuffled)))
    ).collect()
    for candles in (full_series, prefix):
        rows = sorted(
            (row for row in result if row.symbol == candles[0]["symbol"]),
            key=lambda row: row.open_time,
        )
        expected = brute_force.compute_indicators(candles)
        assert [row.target for row in rows] == [
            brute_force.target(expected, index) for index in range(len(expected))
        ]
        for name in ("feature_cvd", "feature_dist_ema_200", "feature_rsi", "atr"):
            assert [row[name] for row in rows] == pytest.approx(
                [row[name] for row in expected], abs=1e-9
            )
