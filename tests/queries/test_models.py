"""Test the model queries: label-derived results must match exactly; tree predictions are checked by held-out accuracy.

The "odd" tables are random walks with no learnable signal, so accuracy is checked on the sample tables only.
"""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import unzip_archives
from tests.comparing import assert_same_rows, run_sql
from wickline.queries import feed
from wickline.queries.sql import build_statement
from wickline.schema import CANDLE_KEY, SERIES_KEY

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize("tables", ["sample", "odd"]),
]

PROBABILITIES = ["p_down", "p_flat", "p_up"]


def load_training_matrix(input_dir) -> pd.DataFrame:
    return (
        run_sql(build_statement("training_matrix"), input_dir)
        .to_pandas()
        .sort_values(list(CANDLE_KEY), ignore_index=True)
    )


def oldest_rows_mask(matrix: pd.DataFrame, percent: int) -> pd.Series:
    return (
        matrix.open_time
        <= matrix.open_time.sort_values().iloc[-(-len(matrix) * percent // 100) - 1]
    )


def majority_class_accuracy(train: pd.DataFrame, test: pd.DataFrame) -> float:
    return (test.label == train.label.mode()[0]).mean()


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(CANDLE_KEY), ignore_index=True)


def verify_against_sql(result_df, statement_name: str, input_dir: str) -> pd.DataFrame:
    """Check the columns covered by the reference SQL, then return the full result as a pandas DataFrame."""
    actual = result_df.toArrow()
    expected = run_sql(
        build_statement(statement_name), input_dir, **unzip_archives(input_dir)
    )
    assert expected.num_rows
    assert_same_rows(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def assert_valid_fold_scores(scores: pd.DataFrame, tables: str) -> None:
    np.testing.assert_allclose(
        scores.mean_accuracy,
        scores.groupby(list(SERIES_KEY)).accuracy.transform("mean"),
    )
    weighted_means = {
        column: np.average(scores[column], weights=scores.n_test)
        for column in scores.columns[5:]
    }
    assert weighted_means["train_accuracy"] >= weighted_means["train_baseline"] + 0.05
    if tables == "sample":
        assert weighted_means["accuracy"] >= weighted_means["baseline_accuracy"] - 0.15


def test_live_signals_match_batch_scoring(spark, folders, tables):
    signals_pdf = verify_against_sql(
        feed.stream_live_signals(spark, folders[tables]),
        "live_barrier_prices",
        folders[tables],
    )
    assert set(signals_pdf.has_model) == {True, False}
    assert signals_pdf.prediction.equals(signals_pdf.batch_prediction)
    assert signals_pdf.prediction.notna().equals(signals_pdf.has_model)
