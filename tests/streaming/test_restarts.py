"""Test that results are independent of micro-batch boundaries, restarts and replayed batches."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import builders
from tests.brute_force import unzip_archives
from tests.builders import (
    time_at,
    make_fetch_record,
    frame,
    make_csv_line,
    millis,
    make_kline_payload,
    table,
)
from tests.comparing import assert_same_rows, run_sql
from tests.failing import list_parquet_files
from tests.streaming.landing import LandingDirectory
from wickline.plans.ingest import ingest_archives
from wickline.queries import stages
from wickline.queries.sql import build_statement
from wickline.sources.inputs import load_input
from wickline.sources.table import Table
from wickline.streaming.archives import ArchiveIngestJob
from wickline.streaming.candles import (
    ClosedCandlesJob,
    LatestCandlesJob,
    ParsedMessagesJob,
    RollingOrderFlowJob,
    StoreUpsertJob,
)
from wickline.streaming.live import LiveFeaturesJob, LiveLabelsJob
from wickline.streaming.monitoring import FeedHealthJob, FeedSessionsJob

JOBS = {
    "stream_parse_messages": (ParsedMessagesJob, ["subscriptions"]),
    "latest_candle_state": (LatestCandlesJob, ["subscriptions"]),
    "stream_closed_candles": (ClosedCandlesJob, ["subscriptions"]),
    "stream_rolling_order_flow": (RollingOrderFlowJob, ["subscriptions"]),
    "stream_live_features": (LiveFeaturesJob, ["subscriptions", "candles"]),
    "stream_live_labels": (LiveLabelsJob, ["subscriptions", "candles"]),
    "stream_feed_health": (FeedHealthJob, []),
    "stream_feed_sessions": (FeedSessionsJob, []),
}
MIDNIGHT = datetime(2024, 1, 2)


@pytest.mark.concurrent
@pytest.mark.parametrize("name", JOBS)
def test_streaming_result_matches_batch_query(
    spark, odd_dir, tmp_path_factory, feed_pieces, name
):
    job_cls, table_names = JOBS[name]
    work_dir = tmp_path_factory.mktemp(name)
    landing_dir = LandingDirectory(spark, work_dir / "log")
    job_dir = str(work_dir / "job")
    result_df = landing_dir.replay(
        lambda: job_cls(
            spark,
            job_dir,
            *(load_input(spark, odd_dir, table_name) for table_name in table_names),
        ),
        feed_pieces,
    )
    assert_same_rows(result_df, run_sql(build_statement(name), odd_dir))


def test_store_upserts_do_not_depend_on_arrival_order(
    spark, odd_dir, log, folder, feed_pieces
):
    store = stages.create_candle_store(spark, odd_dir)
    subscriptions_df = load_input(spark, odd_dir, "subscriptions")
    result_df = log.replay(
        lambda: StoreUpsertJob(spark, folder, subscriptions_df, store),
        feed_pieces[::-1],
    )
    assert_same_rows(
        result_df, run_sql(build_statement("stream_upsert_store"), odd_dir)
    )


def test_order_dependent_job_fails_on_out_of_order_files(
    spark, odd_dir, log, folder, feed_pieces
):
    job = LiveFeaturesJob(
        spark,
        folder,
        load_input(spark, odd_dir, "subscriptions"),
        load_input(spark, odd_dir, "candles"),
    )
    with pytest.raises(Exception, match="landed out of order"):
        log.replay(lambda: job, feed_pieces[:0:-1])


def test_rows_written_per_micro_batch_do_not_grow_with_store_size(
    spark, log, folder, tmp_path
):
    history_lines = [make_csv_line(time_at(i)) for i in range(500)]
    store = Table(spark, str(tmp_path / "store"))
    ingest_archives(
        frame(spark, "archives", [make_fetch_record(1, history_lines)]), store
    )
    job = StoreUpsertJob(
        spark, folder, frame(spark, "subscriptions", [{"symbol": "aaa"}]), store
    )
    query = job.start(log.stream(), every="10 milliseconds")
    try:
        for seq in range(20):
            files_before = list_parquet_files(tmp_path / "store")
            log.land(
                table(
                    "feed_messages",
                    builders.log([make_kline_payload("AAA", time_at(490 + seq))], seq),
                )
            )
            query.processAllAvailable()
            assert (
                sum(
                    pq.read_metadata(file).num_rows
                    for file in list_parquet_files(tmp_path / "store") - files_before
                )
                == 1
            )
    finally:
        query.stop()
    assert tuple(store.read().selectExpr("count(*)", "count(last_seq)").first()) == (
        510,
        20,
    )


def test_streaming_archive_ingest_matches_batch_ingest(
    spark, odd_dir, log, folder, tmp_path
):
    fetches = pq.read_table(f"{odd_dir}/archives.parquet").sort_by("fetch_id")
    job = ArchiveIngestJob(spark, folder, Table(spark, str(tmp_path / "store")))
    result_df = log.replay(
        lambda: job, [fetches[5:6], fetches[6:], fetches[:5]], "archives"
    )
    unzipped_tables = unzip_archives(odd_dir)
    assert_same_rows(
        result_df,
        run_sql(build_statement("winning_archive_lines"), odd_dir, **unzipped_tables),
    )
    assert_same_rows(
        job.dropped(),
        run_sql(
            f"{build_statement('archive_verdicts')} WHERE verdict <> 'ok'",
            odd_dir,
            **unzipped_tables,
        ),
    )


def test_late_message_merges_two_sessions_across_midnight(spark, log, folder):
    def make_messages(*minute_offsets):
        timestamps = [MIDNIGHT + timedelta(minutes=offset) for offset in minute_offsets]
        rows = [
            {
                "seq": millis(ts),
                "received_at": ts,
                "payload": make_kline_payload("A", ts),
            }
            for ts in timestamps
        ]
        return table("feed_messages", rows)

    sessions_df = log.replay(
        lambda: FeedSessionsJob(spark, folder),
        [make_messages(-12, 8, 18.001), make_messages(-2)],
    )
    assert sorted(row.n_messages for row in sessions_df.collect()) == [1, 3]


def test_correction_lowers_window_high_across_midnight(spark, log, folder):
    def make_closed_candle_message(seq, minute_offset, high):
        payload = make_kline_payload(
            "A", MIDNIGHT + timedelta(minutes=minute_offset), h=high
        )
        return table(
            "feed_messages", [{"seq": seq, "received_at": MIDNIGHT, "payload": payload}]
        )

    job = RollingOrderFlowJob(
        spark, folder, frame(spark, "subscriptions", [{"symbol": "a"}])
    )
    windows_df = log.replay(
        lambda: job,
        [
            make_closed_candle_message(1, -5, 105),
            make_closed_candle_message(2, 0, 900),
            make_closed_candle_message(3, 0, 104),
        ],
    )
    expected = [(1, 105), (2, 105), (2, 105), (2, 105), (1, 104)]
    assert [
        (row.n_candles, row.high)
        for row in windows_df.orderBy("window_start").collect()
    ] == expected
