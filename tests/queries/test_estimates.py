"""Check that approximate aggregates stay within their error bounds of the exact values."""

import math

import pytest

from tests.comparing import run_sql
from wickline.queries import feed, market
from wickline.queries.sql import build_statement


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_percentiles_close(estimates_df, sorted_groups, n_percents):
    values_by_key = {
        (key1, key2): values
        for key1, key2, values in (row.values() for row in sorted_groups.to_pylist())
    }
    rows = estimates_df.collect()
    assert len(rows) == n_percents * len(values_by_key)
    for key1, key2, percent, count, estimate in rows:
        values = values_by_key[key1, key2]
        assert count == len(values)
        rank = percent / 100 * count
        tolerance = 0.001 * count + 1
        candidates = values[
            max(math.ceil(rank - tolerance), 1) - 1 : math.floor(rank + tolerance)
        ]
        assert any(
            estimate == pytest.approx(value, rel=1e-9, abs=1e-9) for value in candidates
        )


def test_feature_quantiles(spark, folder):
    exact = run_sql(build_statement("sorted_model_inputs"), folder)
    assert_percentiles_close(
        market.feature_quantiles(spark, folder), exact, n_percents=7
    )


def test_feed_lag_percentiles(spark, folder):
    exact = run_sql(build_statement("sorted_feed_lags"), folder)
    assert_percentiles_close(
        feed.feed_lag_percentiles(spark, folder), exact, n_percents=3
    )


def test_active_symbols(spark, folder):
    exact_by_day = {
        row["day"]: row
        for row in run_sql(build_statement("active_symbols_exact"), folder).to_pylist()
    }
    rows = market.active_symbols_estimate(spark, folder).collect()
    assert sorted(row.active_date for row in rows) == sorted(exact_by_day)
    for row in rows:
        assert row.n_candles == exact_by_day[row.active_date]["n_candles"]
        for column in ("symbols_day", "symbols_30_days"):
            assert row[column] == pytest.approx(
                exact_by_day[row.active_date][column], rel=0.05
            )
