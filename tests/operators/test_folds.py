from collections import defaultdict

import pytest

from tests.builders import time_at, make_inferred_df
from wickline.operators import folds


def make_labelled_df(spark, **rows_per_symbol):
    return make_inferred_df(
        spark,
        [
            {
                "symbol": symbol,
                "timeframe": "5m",
                "open_time": time_at(i),
                "target": i % 3 - 1,
            }
            for symbol, n_rows in rows_per_symbol.items()
            for i in range(n_rows)
        ],
    )


@pytest.mark.usefixtures("small_blocks")
def test_walk_forward_folds_advance_by_one_eighth_and_drop_remainder(spark):
    indices_by_split = defaultdict(set)
    for row in folds.walk_forward_folds(
        make_labelled_df(spark, long=83, short=7)
    ).collect():
        indices_by_split[row.symbol, row.fold, row.fold_role].add(row.row_index)
    assert len(indices_by_split) == 8
    for fold, offset in enumerate([0, 10, 20, 30], start=1):
        assert indices_by_split["long", fold, "train"] == set(
            range(offset, offset + 40)
        )
        assert indices_by_split["long", fold, "test"] == set(
            range(offset + 40, offset + 50)
        )


def test_training_matrix_includes_all_feature_columns(spark):
    df = make_labelled_df(spark, AAA=3).selectExpr(
        "*", "1D AS feature_z", "2D AS atr", "3D AS feature_a"
    )
    matrix_df = folds.training_matrix(df)
    assert matrix_df.columns[3:] == ["row_index", "feature_z", "feature_a", "label"]
    assert sorted((row.row_index, row.label) for row in matrix_df.collect()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_rejects_input_without_feature_columns(spark):
    with pytest.raises(ValueError, match="no model input"):
        folds.feature_column_names(make_labelled_df(spark, AAA=1))


def test_time_split_keeps_equal_timestamps_in_same_split(spark):
    rows = folds.time_split(
        make_labelled_df(spark, AAA=6, BBB=4), {"train": 50, "check": 90}, rest="test"
    ).collect()
    expected_roles = ["train"] * 6 + ["check"] * 3 + ["test"]
    assert [
        row.role for row in sorted(rows, key=lambda row: row.open_time)
    ] == expected_roles
