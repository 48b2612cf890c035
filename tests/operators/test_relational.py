"""Test lookup joins, as-of joins, ranks, correlations and connected components against naive reference results."""

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from tests.builders import time_at, make_inferred_df
from tests.comparing import assert_same_rows
from tests.explaining import get_plan_nodes
from wickline.operators.as_of import as_of_join
from wickline.operators.components import connected_components
from wickline.operators.correlation import find_strong_correlations
from wickline.operators.joins import BROADCAST_BYTES_KEY, LookupTable
from wickline.operators.ranks import rank_distinct_values
from wickline.session import configured


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(
    spark, nothing_broadcast, how
):
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id % 7) AS key", "id")
    lookup_df = spark.range(4).selectExpr("id AS key", "id * 10 AS fact")
    joined_df = LookupTable(lookup_df, ["key"]).join(df, how, spread_by="id")
    assert "Generate" in get_plan_nodes(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_large_lookup_join_skips_salting_without_hot_keys(spark, nothing_broadcast):
    df = spark.range(3000).selectExpr("id % 100 AS key", "id")
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 10 AS fact")
    assert "Generate" not in get_plan_nodes(
        LookupTable(lookup_df, ["key"]).join(df, spread_by="id")
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_broadcast_depends_on_size_in_bytes(spark, width, is_broadcast):
    lookup_df = spark.range(5).selectExpr("id", f"array(repeat('x', {width})) AS notes")
    with configured(
        spark, {BROADCAST_BYTES_KEY: 5_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = LookupTable(lookup_df, ["id"]).join(spark.range(9), spread_by=None)
        assert ("BroadcastExchange" in get_plan_nodes(joined_df)) == is_broadcast


def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark):
    left_df = make_inferred_df(
        spark, [{"key": key, "time": time_at(i)} for key in "ab" for i in (0, 1, 2, 9)]
    )
    right_df = make_inferred_df(
        spark,
        [
            {"key": "a", "time": time_at(i), "level": level}
            for i, level in ((1, 5), (3, 9), (4, 2))
        ],
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "time").orderBy("key", "time")
    assert [row.level for row in joined_df.collect()] == [
        None,
        5,
        5,
        2,
        None,
        None,
        None,
        None,
    ]


def test_ranks_handle_ties_across_range_partitions(spark):
    rng = random.Random(1)
    groups = {
        "hot": [0] * 400 + [rng.randrange(-90, 90) for _ in range(500)],
        "cold": [3, 3, 1],
    }
    df = make_inferred_df(
        spark,
        [
            {"key": key, "value": value}
            for key, values in groups.items()
            for value in values
        ],
    )
    expected = {
        (
            key,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for key, values in groups.items()
        for value in set(values)
    }
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert sorted(
            map(tuple, rank_distinct_values(df, ["key"], "value").collect())
        ) == sorted(expected)


def test_correlations_use_only_common_timestamps_across_multiple_panels(spark):
    rng = np.random.default_rng(0)
    common_factor = rng.normal(size=(1_500, 1))
    noise = rng.normal(size=(1_500, 14))
    wide_pdf = pd.DataFrame(common_factor + noise * np.linspace(0.2, 2, 14))
    wide_pdf[12], wide_pdf.loc[40:, 13] = 0.1, np.nan
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.2).add_prefix("S")
    rows = [
        {"symbol": symbol, "open_time": time_at(i), "value": value}
        for (i, symbol), value in wide_pdf.stack().items()
    ]
    corr_matrix = wide_pdf.drop(columns="S12").corr(min_periods=100)
    expected = {
        (a, b): corr_matrix[a][b]
        for a, b in combinations(sorted(corr_matrix), 2)
        if corr_matrix[a][b] >= 0.5
    }

    actual = find_strong_correlations(
        make_inferred_df(spark, rows), 100, 0.5, panel_symbols=3
    ).collect()
    assert len(actual) == len(expected) > 10
    assert {
        (row.symbol_a, row.symbol_b): row.correlation for row in actual
    } == pytest.approx(expected)
    assert all(
        row.n_common == len(wide_pdf[[row.symbol_a, row.symbol_b]].dropna())
        for row in actual
    )


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *pairwise(chain),
        *((250, leaf) for leaf in range(200, 230)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    roots = dict(
        connected_components(
            make_inferred_df(spark, [{"a": a, "b": b} for a, b in edges])
        ).collect()
    )
    assert roots == dict.fromkeys(range(101, 164), 100) | dict.fromkeys(
        [*range(201, 230), 250], 200
    ) | {2: 1, 3: 1}
