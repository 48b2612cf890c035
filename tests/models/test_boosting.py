import multiprocessing
import re
import resource
from array import array
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import time_at, make_inferred_df
from tests.explaining import get_plan_text
from wickline.models import distributed, pooled
from wickline.operators import folds
from wickline.scratch import checkpoint
from wickline.sources.table import Table


def make_labelled_rows(symbol, n_rows, target=lambda i: i % 3 - 1):
    """Build labelled rows whose feature cycles through -1, 0, 1. ``atr`` leaks the target but is not a model feature."""
    base = {"symbol": symbol, "timeframe": "5m"}
    return [
        base
        | {
            "open_time": time_at(i),
            "feature_x": i % 3 - 1.0,
            "atr": float(target(i)),
            "target": target(i),
        }
        for i in range(n_rows)
    ]


def test_binned_point_count_is_independent_of_row_count(spark):
    bin_edges = np.array([[0.0, 1, 2]] * 2)
    for n_rows in (480, 48_000):
        df = spark.range(n_rows).selectExpr(
            "int(id % 3) AS label", "array(id % 4, double(id DIV 4 % 4)) AS values"
        )
        points = distributed._build_binned_points(
            df, bin_edges, [(True, True), (True, False)], n_tasks=3
        ).collect()
        assert (
            sorted((row.view, row.n_2) for row in points)
            == [(0, n_rows // 48)] * 16 + [(1, n_rows // 12)] * 4
        )


def test_pooled_split_supports_column_pruning(spark):
    labels_df = (
        pooled.split_by_time(make_inferred_df(spark, make_labelled_rows("AAA", 30)))
        .filter("role = 'train'")
        .select("label")
    )
    assert "ReadSchema: struct<open_time:timestamp_ntz,label:int>" in get_plan_text(
        labels_df
    )
    assert labels_df.count() == 24
