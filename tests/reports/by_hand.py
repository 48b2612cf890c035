"""Helpers for report tests with small inputs and hand-computed expected results."""

import pytest
from pyspark.sql import DataFrame

from tests.builders import time_at, frame, make_candles
from wickline.schema import SERIES_KEY


def make_timeframes_df(spark) -> DataFrame:
    step_seconds = {"5m": 300, "1h": 3_600, "1d": 86_400}
    return frame(
        spark,
        "timeframes",
        [
            {"timeframe": name, "step_seconds": step}
            for name, step in step_seconds.items()
        ],
    )


def columns(symbol="A", timeframe="5m", first=0, **values: list) -> list[dict]:
    """Build consecutive rows of one series from per-column value lists."""
    rows = (
        dict(zip(values, row, strict=True))
        for row in zip(*values.values(), strict=True)
    )
    series_key = {"symbol": symbol, "timeframe": timeframe}
    return [
        series_key | {"open_time": time_at(index)} | row
        for index, row in enumerate(rows, first)
    ]


def make_unit_atr_features(closes: list[float], symbol="A") -> list[dict]:
    """Build feature rows with barriers 2 above and 1 below the close. Constant volume makes every horizon 16 rows."""
    return [
        row | {"atr": 1.0, "high": row["close"], "low": row["close"]}
        for row in make_candles(symbol, closes)
    ]


def assert_rows(report_df: DataFrame, expected: list[tuple], drop=SERIES_KEY) -> None:
    """Assert that the report has exactly the expected rows, ignoring row order and the `drop` columns."""

    def sort_nulls_last(rows):
        return sorted(
            map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
        )

    def approx_row(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert sort_nulls_last(report_df.drop(*drop).collect()) == list(
        map(approx_row, sort_nulls_last(expected))
    )
