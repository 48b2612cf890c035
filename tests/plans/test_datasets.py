import pyarrow.parquet as pq
import pytest

from tests.builders import time_at, make_fetch_record, frame, make_csv_line, table
from tests.comparing import assert_same_rows, run_sql
from tests.failing import list_parquet_files, stopped_at
from wickline.operators.cleaning import clean_csv_months
from wickline.operators.labels import BarrierRule
from wickline.plans import datasets, ingest, research
from wickline.plans.backfill import backfill
from wickline.plans.research import ResearchPipeline
from wickline.queries import stages
from wickline.queries.sql import build_statement
from wickline.session import configured
from wickline.sources.inputs import load_input
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table


def test_build_labels_requires_feature_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished feature dataset"):
        datasets.build_labels(
            spark, str(tmp_path / "features"), str(tmp_path / "labels")
        )


def test_build_labels_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        datasets.build_labels(spark, str(tmp_path), str(tmp_path))


def test_research_pipeline_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    archives_path = str(tmp_path / "archives.parquet")
    run_dir = tmp_path / "run"
    uptrend_lines = [make_csv_line(time_at(i), 100 + i) for i in range(40)]
    pq.write_table(
        table(
            "archives",
            [make_fetch_record(1, uptrend_lines), make_fetch_record(2, b"cut off")],
        ),
        archives_path,
    )

    with stopped_at(research, "build_labels"):
        ResearchPipeline(spark, archives_path, str(run_dir)).labels()
    completed_files = list_parquet_files(run_dir)
    assert ResearchPipeline(spark, archives_path, str(run_dir)).labels().count() == 27
    assert completed_files < list_parquet_files(run_dir)
    assert [
        row.verdict
        for row in ingest.read_dropped_files(
            Table(spark, f"{run_dir}/candles")
        ).collect()
    ] == ["corrupt"]

    zero_pt_pipeline = ResearchPipeline(
        spark, archives_path, str(run_dir), BarrierRule(pt_multiplier=0.0)
    )
    assert zero_pt_pipeline.labels().filter("target = 1").count() == 11
    assert completed_files < list_parquet_files(run_dir)

    pq.write_table(
        table("archives", [make_fetch_record(1, uptrend_lines[:13])]), archives_path
    )
    assert zero_pt_pipeline.labels().count() == 0


def test_invalid_fetches_are_quarantined_with_raw_bytes(spark, tmp_path):
    # Synthetic response bodies: a valid archive, an HTML page, and a 404 for a missing month.
    fetches = [
        make_fetch_record(1, [make_csv_line(time_at(0))]),
        make_fetch_record(2, b"<html>"),
        make_fetch_record(3, b"not found", status=404),
    ]
    assert (
        ingest.quarantine_archives(
            frame(spark, "archives", fetches), str(tmp_path)
        ).count()
        == 3
    )
    quarantine_df = (
        SnapshotStore(spark, str(tmp_path))
        .read("quarantine")
        .select("fetch_id", "verdict", "zip_bytes")
    )
    assert list(map(tuple, quarantine_df.collect())) == [(2, "corrupt", b"<html>")]


def test_long_series_is_written_to_multiple_files_in_time_order(spark, tmp_path):
    descending_lines = [make_csv_line(time_at(i)) for i in reversed(range(400))]
    with configured(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        ingest.ingest_archives(
            frame(spark, "archives", [make_fetch_record(1, descending_lines)]),
            Table(spark, str(tmp_path)),
        )
    files = sorted(list_parquet_files(tmp_path / "timeframe=5m"))
    times = [
        time for file in files for time in pq.read_table(file)["open_time"].to_pylist()
    ]
    assert len(files) > 1
    assert times == [time_at(i) for i in range(400)]


def test_merge_archives_is_idempotent(spark, odd_dir, tmp_path):
    store = Table(spark, str(tmp_path))
    archives_df = load_input(spark, odd_dir, "archives")
    assert {
        row.action for row in ingest.merge_archives(archives_df, store).collect()
    } == {"inserted"}
    written_files = list_parquet_files(tmp_path)
    assert {
        row.action for row in ingest.merge_archives(archives_df, store).collect()
    } == {"unchanged"}
    assert written_files <= list_parquet_files(tmp_path)


def test_interrupted_backfill_completes_on_rerun(spark, odd_dir):
    store = stages.create_candle_store(spark, odd_dir)
    label_table = stages.create_label_table(spark, odd_dir)
    historical_df = clean_csv_months(load_input(spark, odd_dir, "csv_lines")).candles
    with stopped_at(Table, "upsert"):
        backfill(historical_df, store, label_table)
    assert backfill(historical_df, store, label_table).count() == 3
    assert backfill(historical_df, store, label_table).count() == 0

    expected_candles = run_sql(build_statement("backfilled_candles"), odd_dir)
    assert_same_rows(store.read(), expected_candles)
    assert_same_rows(
        label_table.read(),
        run_sql(
            build_statement("label_candles", candles="stored"),
            odd_dir,
            stored=expected_candles,
        ),
    )
