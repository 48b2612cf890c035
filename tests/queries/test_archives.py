"""Compare the archive queries with a reference that unzips in memory and does the rest in SQL."""

import pytest

from tests.brute_force import unzip_archives
from tests.comparing import assert_same_rows, run_sql
from wickline.queries import feed, ingest, labels
from wickline.queries.sql import build_statement

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize("tables", ["sample", "odd"]),
]

QUERIES = {
    "archive_verdicts": ingest.validate_archives,
    "archived_candles": ingest.ingest_candles,
    "refreshed_series": ingest.refresh_candle_store,
    "merged_candles": ingest.merge_archives_into_store,
    "months_without_data": ingest.missing_months_plan,
    "archived_labels": labels.archives_to_labels,
    "winning_archive_lines": feed.stream_archive_ingest,
    "feed_against_archives": feed.reconcile_feed_with_archives,
}


def test_unzipped_lines_match_reference(spark, folders, tables):
    assert_same_rows(
        ingest.unzip_archive_lines(spark, folders[tables]),
        unzip_archives(folders[tables])["unzipped"],
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, folders, name, tables):
    expected = run_sql(
        build_statement(name), folders[tables], **unzip_archives(folders[tables])
    )
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, folders[tables]), expected)
