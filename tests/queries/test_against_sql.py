"""Check that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from wickline.operators.blocks import BLOCK_ROWS_CONFIG_KEY
from wickline.operators.joins import BROADCAST_BYTES_KEY
from wickline.queries import sql
from wickline.queries.catalog import all_queries
from wickline.session import configured

QUERIES = {name: query for name, query in all_queries().items() if name in sql.names()}
# Together these queries cover every kind of step, running aggregate and lookup.
WINDOW_QUERIES = (
    "barrier_levels",
    "cvd_price_divergence",
    "ema_span_sweep",
    "fold_feature_drift",
    "hourly_context_features",
    "late_message_audit",
    "non_overlapping_hit_rates",
    "rsi_extreme_episodes",
)


def assert_query_matches_sql(spark, name, input_dir):
    expected = run_sql(sql.build_statement(name), input_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, input_dir), expected)


@pytest.mark.concurrent
@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, folders, name, tables):
    assert_query_matches_sql(spark, name, folders[tables])


@pytest.mark.concurrent
@pytest.mark.parametrize("name", WINDOW_QUERIES)
def test_query_matches_sql_with_small_blocks_and_salted_joins(spark, odd_dir, name):
    isolated_session = spark.newSession()
    with configured(
        isolated_session, {BLOCK_ROWS_CONFIG_KEY: 60, BROADCAST_BYTES_KEY: -1}
    ):
        assert_query_matches_sql(isolated_session, name, odd_dir)
