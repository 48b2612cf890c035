"""Incrementally built datasets match a full build, including after failures, replays and backfills."""

import pytest

from tests.builders import frame, make_candles
from tests.comparing import assert_same_rows, run_sql
from tests.explaining import get_plan_nodes, written_plans
from tests.failing import list_parquet_files, stopped_at
from wickline.operators import continuation
from wickline.operators.indicators import candle_features
from wickline.operators.labels import BarrierRule, label_candles
from wickline.plans.backfill import backfill
from wickline.plans.datasets import build_features, build_labels
from wickline.plans.incremental import append_features, update_labels
from wickline.queries import stages
from wickline.queries.sql import build_statement
from wickline.schema import CANDLE_KEY
from wickline.scratch import checkpoint
from wickline.sources.inputs import load_input
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table


@pytest.fixture
def loads(spark, odd_dir):
    """Split the candles into three loads. Warm-up spans the first two, and some series skip a load or start late."""
    load_index_expr = """
    CASE WHEN open_time < TIMESTAMP_NTZ '2024-03-09 12:30:00' AND symbol != 'aaa' THEN 0
         WHEN open_time < TIMESTAMP_NTZ '2024-03-09 20:30:00' AND symbol != '007' THEN 1 ELSE 2 END
    """
    return [
        load_input(spark, odd_dir, "candles").filter(f"{load_index_expr} = {index}")
        for index in range(3)
    ]


def test_append_features_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, loads, tmp_path
):
    path = str(tmp_path)
    append_features(loads[0], path)
    initial_files = list_parquet_files(tmp_path)
    with stopped_at(SnapshotStore, "write"):
        append_features(loads[1], path)
    assert append_features(loads[0], path).isEmpty()
    append_features(loads[1], path)
    append_features(loads[2], path)
    assert_same_rows(
        Table(spark, path).read().drop("load"),
        run_sql(build_statement("candle_features"), odd_dir),
    )
    assert initial_files < list_parquet_files(tmp_path)


def test_update_labels_recovers_from_failure_and_is_idempotent(
    spark, odd_dir, loads, tmp_path
):
    path = str(tmp_path)
    update_labels(loads[0].union(loads[1]), path)
    with stopped_at(SnapshotStore, "prune"):
        update_labels(loads[2], path)
    changes_df = update_labels(loads[2], path).select("action", "old_target").distinct()
    assert dict(changes_df.collect()) == {"inserted": None, "updated": 0}
    assert update_labels(loads[2], path).isEmpty()
    assert_same_rows(
        Table(spark, path).read(), run_sql(build_statement("label_candles"), odd_dir)
    )


def test_update_labels_handles_loads_split_into_blocks(
    spark, odd_dir, loads, tmp_path, small_blocks
):
    update_labels(loads[0], str(tmp_path))
    update_labels(loads[1].union(loads[2]), str(tmp_path))
    assert_same_rows(
        Table(spark, str(tmp_path)).read(),
        run_sql(build_statement("label_candles"), odd_dir),
    )


def test_incremental_load_resumes_after_backfill(spark, odd_dir, loads, tmp_path):
    store = Table(spark, str(tmp_path / "store"))
    path = str(tmp_path / "labels")
    initial_df = loads[1].union(loads[0].filter("symbol = 'FLAT'"))
    backfill_df = loads[0]
    store.write(initial_df)
    update_labels(initial_df, path)
    backfill(backfill_df, store, Table(spark, path))
    update_labels(loads[2], path)
    assert_same_rows(
        Table(spark, path).read(), run_sql(build_statement("label_candles"), odd_dir)
    )

    with pytest.raises(ValueError, match="other settings"):
        update_labels(loads[2], path, BarrierRule(pt_multiplier=3))
    with pytest.raises(ValueError, match="grows load by load"):
        build_labels(spark, store.location.path, path)


def test_incremental_load_extends_full_build_after_store_grows(
    spark, odd_dir, loads, tmp_path
):
    store = Table(spark, str(tmp_path / "store"))
    store.write(loads[0])
    features = build_features(spark, store.location.path, str(tmp_path / "features"))
    labels = build_labels(spark, features.location.path, str(tmp_path / "labels"))
    new_candles_df = loads[1].union(loads[2])
    store.upsert(new_candles_df, CANDLE_KEY)

    append_features(new_candles_df, features.location.path)
    assert_same_rows(
        features.read(), run_sql(build_statement("candle_features"), odd_dir)
    )
    with pytest.raises(ValueError, match="other settings"):
        update_labels(
            new_candles_df, labels.location.path, BarrierRule(pt_multiplier=3)
        )
    update_labels(new_candles_df, labels.location.path)
    assert_same_rows(labels.read(), run_sql(build_statement("label_candles"), odd_dir))


def test_incremental_load_raises_when_source_history_changed(spark, loads, tmp_path):
    store = Table(spark, str(tmp_path / "store"))
    store.write(loads[1])
    features = build_features(spark, store.location.path, str(tmp_path / "features"))
    store.upsert(loads[0], CANDLE_KEY)
    with pytest.raises(ValueError, match="has changed"):
        append_features(loads[2], features.location.path)


def test_incremental_load_raises_without_saved_state(spark, odd_dir, loads):
    with pytest.raises(ValueError, match="no state"):
        update_labels(loads[2], stages.create_label_table(spark, odd_dir).location.path)


def test_initial_load_shuffles_once_end_to_end(spark, tmp_path, monkeypatch):
    closes = [100.0 + i % 7 for i in range(80)]
    candles_df = frame(
        spark, "candles", make_candles("A", closes) + make_candles("B", closes[::-1])
    )
    checkpoint_plans = []
    monkeypatch.setattr(
        continuation,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_plan_nodes(df)) or checkpoint(df),
    )
    with written_plans() as write_plans:
        update_labels(candles_df, str(tmp_path))
    assert [plan.count("Exchange") for plan in checkpoint_plans + write_plans] == [
        1,
        0,
        0,
    ]
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), label_candles(candle_features(candles_df))
    )
