"""Test that block-partitioned scans match standard window functions and that blocks stay within the size limit."""

import random
import re
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import START, frame, make_inferred_df, make_candles
from tests.comparing import assert_same_rows
from tests.explaining import get_plan_nodes, get_plan_text
from wickline.operators.blocks import (
    BLOCK_COLUMN,
    BLOCK_ROWS_CONFIG_KEY,
    get_block_metadata,
)
from wickline.operators.folds import walk_forward_folds
from wickline.operators.indicators import candle_features
from wickline.operators.labels import label_candles
from wickline.operators.running import DecayedSum, RunningMax, RunningSum
from wickline.operators.series import BY_TIME, SeriesOrdering, ScanStep
from wickline.queries import features, stages
from wickline.session import configured
from wickline.sources.inputs import load_input

TICK_ORDERING = SeriesOrdering(("key",), "tick")


@pytest.fixture(scope="module")
def ticks(spark):
    """Return ticks for two small keys and one hot key that spans the int64 range in clusters of very different density."""
    rng = random.Random(3)
    hot_ticks = [
        -(2**63),
        2**63 - 1,
        *range(-40, 80),
        *range(10**6, 10**9, 10**7),
        *range(10**15, 10**15 + 900, 9),
    ]
    key_tick_pairs = [
        *(("hot", tick) for tick in hot_ticks),
        *(("cold", tick) for tick in range(3)),
        ("single", 0),
    ]
    values = (None, -2.0, 0.0, 1.5, 7.0, 30.0)
    return make_inferred_df(
        spark,
        [
            {"key": key, "tick": tick, "value": rng.choice(values)}
            for key, tick in key_tick_pairs
        ],
    )


@pytest.mark.parametrize("block_rows", [2, 25, 1_000])
def test_scan_matches_window_functions_over_full_series(spark, ticks, block_rows):
    value = F.col("value")
    series_window = Window.partitionBy("key").orderBy("tick")
    rolling_window = series_window.rowsBetween(-4, 0)
    history = F.collect_list(F.zeroifnull(value)).over(series_window)
    expected_df = ticks.withColumns(
        {
            "row_index": F.row_number().over(series_window).cast("long") - 1,
            "series_rows": F.count("*").over(Window.partitionBy("key")),
            "before": F.lag(value, 7).over(series_window),
            "after": F.lead(value, 5).over(series_window),
            "mean": F.when(
                F.count(value).over(rolling_window) == 5,
                F.avg(value).over(rolling_window),
            ),
            "total": F.zeroifnull(F.sum(value).over(series_window)),
            "record": F.max(value * F.col("tick")).over(series_window),
            "slow": F.aggregate(history, F.lit(0.0), lambda acc, x: acc * 0.99 + x),
            "fast": F.aggregate(history, F.lit(0.0), lambda acc, x: acc * 0.001 + x),
        }
    )
    running_aggregates = {
        "total": RunningSum(value),
        "record": RunningMax(value * F.col("tick")),
        "slow": DecayedSum(value, 0.99),
        "fast": DecayedSum(value, 0.001),
    }
    with configured(spark, {BLOCK_ROWS_CONFIG_KEY: block_rows}):
        actual_df = TICK_ORDERING.scan(
            ticks,
            TICK_ORDERING.numbering(),
            TICK_ORDERING.shifted("value", -7, "before"),
            TICK_ORDERING.shifted("value", 5, "after"),
            ScanStep(
                [{"mean": TICK_ORDERING.rolling_mean(value, 5)}],
                reads=["value"],
                behind=4,
            ),
            ScanStep(running=running_aggregates),
        )
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_blocks_stay_within_size_limit_on_skewed_data(ticks, small_blocks):
    block_sizes = (
        TICK_ORDERING.in_blocks(ticks).groupBy("key", BLOCK_COLUMN).count().collect()
    )
    assert max(row["count"] for row in block_sizes) <= 60
    assert {row.key for row in block_sizes if row[BLOCK_COLUMN] is not None} == {"hot"}


def test_series_with_one_third_of_rows_is_split_automatically(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "id AS tick"
    )
    block_sizes_df = TICK_ORDERING.in_blocks(df).groupBy("key", BLOCK_COLUMN).count()
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 30_000


def test_block_column_is_reused_only_for_same_ordering(spark, small_blocks):
    candles_df = frame(
        spark,
        "candles",
        make_candles("AAA", [1.0] * 100, start=START, step=timedelta(seconds=1)),
    )
    blocked_df = BY_TIME.in_blocks(candles_df)
    assert BY_TIME.in_blocks(blocked_df) is blocked_df
    assert get_block_metadata(
        SeriesOrdering(("symbol",), "open_time").in_blocks(blocked_df)
    ).ordering == ["symbol", "open_time"]


def test_scan_handles_empty_input(ticks):
    assert TICK_ORDERING.scan(ticks.limit(0), TICK_ORDERING.numbering()).count() == 0


def test_features_and_labels_share_one_shuffle_and_one_sort(spark, data_dir):
    nodes = get_plan_nodes(stages.load_labelled(spark, data_dir))
    assert (nodes.count("Exchange"), nodes.count("Sort"), nodes.count("Window")) == (
        1,
        1,
        3,
    )
    assert not [node for node in nodes if "Python" in node or "Arrow" in node]


def test_split_series_values_are_read_and_shuffled_once_across_jobs(
    spark, odd_dir, small_blocks
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("float")
    def count_reads(values: pa.Array) -> pa.Array:
        rows_read.add(len(values))
        return values

    candles_df = load_input(spark, odd_dir, "candles")
    blocked_df = BY_TIME.in_blocks(candles_df.withColumn("close", count_reads("close")))
    folds_df = walk_forward_folds(label_candles(candle_features(blocked_df)))
    plan = get_plan_text(folds_df)
    assert "REPARTITION" not in plan and "SinglePartition" not in plan
    assert not [
        exchange
        for exchange in re.findall(r"Exchange\nInput .*", plan)
        if "volume#" in exchange
    ]
    assert folds_df.collect()
    assert rows_read.value == candles_df.count()


def test_indicator_reads_only_required_columns(spark, data_dir):
    expected = "ReadSchema: struct<symbol:string,timeframe:string,open_time:timestamp_ntz,close:float>"
    assert expected in get_plan_text(features.ema_distance(spark, data_dir))
