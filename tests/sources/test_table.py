from dataclasses import replace
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import frame, make_candles, table
from tests.comparing import assert_same_rows
from tests.explaining import written_plans
from tests.failing import list_parquet_files, stopped_at
from wickline.operators.dedup import overlay
from wickline.schema import CANDLE_KEY, SERIES_KEY
from wickline.session import configured
from wickline.sources.changes import ChangeLog, DedupRule
from wickline.sources.layout import SERIES_LAYOUT, Layout
from wickline.sources.location import Location, require_disjoint_paths
from wickline.sources.snapshots import SnapshotStore
from wickline.sources.table import Table

ONE_BUCKET, MANY_BUCKETS = (
    replace(SERIES_LAYOUT, buckets=count) for count in (1, 1000)
)
SERIES_PARTITIONED_LAYOUT = Layout(keys=("timeframe", "symbol"))
parametrize_layouts = pytest.mark.parametrize(
    "layout", [MANY_BUCKETS, SERIES_PARTITIONED_LAYOUT], ids=["buckets", "folders"]
)


def make_monthly_candles(symbol, closes):
    return make_candles(symbol, closes, "1d", step=timedelta(days=31))


@pytest.fixture
def fill(spark, tmp_path):
    def write_table(rows, layout=SERIES_LAYOUT):
        store = Table(spark, str(tmp_path), layout)
        store.write(frame(spark, "candles", rows))
        return store

    return write_table


@parametrize_layouts
def test_special_key_values_round_trip_through_partition_paths(spark, fill, layout):
    symbols = ("", "007", "7", "a/b=c", " A ", "a", "%41", "_x", "é*", "{a}")
    rows = [
        row
        for symbol in symbols
        for row in make_candles(symbol, [1.0], timeframe=symbol)
    ]
    store = fill(rows, layout)
    for actual_df in (
        store.read(),
        store.read(symbols),
        store.read_partitions_of(frame(spark, "candles", rows)),
    ):
        assert_same_rows(actual_df, table("candles", rows))


@parametrize_layouts
def test_empty_table_preserves_schema(fill, layout):
    assert_same_rows(fill([], layout).read(), table("candles", []))


@parametrize_layouts
def test_replace_series_removes_old_rows_and_leaves_other_series_untouched(
    spark, fill, tmp_path, layout
):
    fill(make_monthly_candles("B", [1.0, 1.0]), layout)
    other_series_files = list_parquet_files(tmp_path)
    reopened_store = fill(make_monthly_candles("A", [1.0, 1.0, 1.0]))
    reopened_store.replace(
        frame(spark, "candles", make_monthly_candles("A", [2.0])), per=SERIES_KEY
    )
    assert_same_rows(
        reopened_store.read(),
        table(
            "candles",
            make_monthly_candles("A", [2.0]) + make_monthly_candles("B", [1.0, 1.0]),
        ),
    )
    assert list_parquet_files(tmp_path) > other_series_files != set()


def test_replace_and_clear_preserve_other_series_in_same_bucket(spark, fill):
    other_rows = make_monthly_candles("B", [1.0] * 4) + make_candles("A", [7.0])
    store = fill(make_monthly_candles("A", [1.0] * 5)[1:] + other_rows, ONE_BUCKET)
    store.replace(
        frame(spark, "candles", make_monthly_candles("A", [2.0])), per=SERIES_KEY
    )
    assert_same_rows(
        store.read(), table("candles", make_monthly_candles("A", [2.0]) + other_rows)
    )
    store.clear(
        frame(spark, "candles", make_monthly_candles("A", [2.0])).select(*SERIES_KEY)
    )
    assert_same_rows(store.read(), table("candles", other_rows))


def test_schema_retains_column_until_all_rows_with_it_are_replaced(spark, tmp_path):
    store = Table(spark, str(tmp_path))
    base_df = frame(spark, "candles", make_monthly_candles("A", [1.0]))
    store.write(
        frame(spark, "candles", make_monthly_candles("B", [1.0])).withColumn(
            "last_seq", F.lit(7)
        )
    )
    store.replace(base_df, per=SERIES_KEY)
    assert dict(store.read().select("symbol", "last_seq").collect()) == {
        "A": None,
        "B": 7,
    }
    store.replace(base_df)
    assert_same_rows(store.read(), base_df)


def test_full_replace_drops_series_missing_from_input(spark, fill):
    store = fill(
        make_monthly_candles("A", [1.0])
        + make_monthly_candles("B", [1.0])
        + make_monthly_candles("", [1.0])
    )
    store.replace(frame(spark, "candles", make_monthly_candles("A", [2.0])))
    assert_same_rows(store.read(), table("candles", make_monthly_candles("A", [2.0])))


@pytest.mark.parametrize("max_named", [0, 10], ids=["joined", "named"])
def test_upsert_rewrites_only_affected_month_partitions(
    spark, fill, tmp_path, monkeypatch, max_named
):
    monkeypatch.setattr("wickline.sources.table.MAX_NAMED_PARTITIONS", max_named)
    store = fill(
        make_monthly_candles("A", [1.0, 1.0, 1.0]) + make_monthly_candles("B", [1.0]),
        ONE_BUCKET,
    )
    files_before = list_parquet_files(tmp_path)
    store.upsert(frame(spark, "candles", make_monthly_candles("A", [None])), CANDLE_KEY)
    assert_same_rows(
        store.read(),
        table(
            "candles",
            make_monthly_candles("A", [None, 1.0, 1.0])
            + make_monthly_candles("B", [1.0]),
        ),
    )
    assert (
        len(files_before - list_parquet_files(tmp_path))
        == len(list_parquet_files(tmp_path) - files_before)
        == 1
    )


def test_partition_pruning_lists_only_matching_directories(spark, fill, monkeypatch):
    store = fill(
        make_monthly_candles("A", [1.0, 2.0]) + make_monthly_candles("B", [3.0]),
        MANY_BUCKETS,
    )
    listed_paths, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda location, *glob: listed_paths.append(location.path)
        or original_names(location, *glob),
    )
    requested_df = frame(spark, "candles", make_monthly_candles("A", [1.0]))
    month_df = store.read_partitions_of(requested_df)
    symbol_df = store.read(["A"])
    assert_same_rows(month_df, requested_df)
    assert (len(month_df.inputFiles()), len(symbol_df.inputFiles())) == (1, 2)
    assert len({path for path in listed_paths if "bucket=" in path}) == 1
    assert store.read(["absent"]).isEmpty()


def test_upsert_interrupted_during_partition_overwrite_loses_no_data(
    spark, fill, tmp_path
):
    store = fill(make_candles("A", [1.0] * 3) + make_monthly_candles("B", [1.0]))
    updates_df = frame(spark, "candles", make_candles("A", [2.0]))
    with stopped_at(Table, "_write_partitions"):
        store.upsert(updates_df, CANDLE_KEY)
    for file in list_parquet_files(tmp_path / "timeframe=5m"):
        file.unlink()
    expected = table(
        "candles", make_candles("A", [2.0, 1.0, 1.0]) + make_monthly_candles("B", [1.0])
    )
    assert_same_rows(store.read(), expected)
    Table(spark, str(tmp_path)).upsert(updates_df, CANDLE_KEY)
    assert_same_rows(store.read(), expected)


def test_read_rejects_partially_replaced_table(spark, fill):
    store = fill(make_monthly_candles("A", [1.0, 1.0]))
    replacement_df = frame(spark, "candles", make_monthly_candles("A", [2.0]))
    with stopped_at(Table, "_empty_partitions"):
        store.replace(replacement_df)
    with pytest.raises(RuntimeError, match="half replaced"):
        store.read()
    store.replace(replacement_df)
    assert_same_rows(store.read(), replacement_df)


def test_append_is_idempotent_across_compaction_merges_and_failures(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wickline.sources.table.MAX_WAITING_ENTRIES", 1)

    def sum_counts(df):
        return df.groupBy("open_time").agg(F.sum("n").alias("n"))

    def open_counts_table():
        return Table(
            spark, str(tmp_path), Layout(keys=(), period="day"), combine=sum_counts
        )

    def make_batch(num_rows):
        return frame(spark, "candles", make_candles("A", [1.0] * num_rows)).selectExpr(
            "open_time", "1L AS n"
        )

    open_counts_table().append(make_batch(50), 0)
    with stopped_at(ChangeLog, "mark_merged"):
        open_counts_table().append(make_batch(1), 1)
    assert open_counts_table().read().agg(F.sum("n")).first()[0] == 51
    for batch_id in (1, 2, 2, 3, 3):
        open_counts_table().append(make_batch(1), batch_id)
    assert sorted(row.n for row in open_counts_table().read().collect()) == [1] * 49 + [
        4
    ]
    assert spark.read.parquet(str(tmp_path)).agg(F.sum("n")).first()[0] == 51
    open_counts_table().settle()
    assert spark.read.parquet(str(tmp_path)).agg(F.sum("n")).first()[0] == 53


def test_new_reader_applies_dedup_rule_of_appended_changes(spark, fill, tmp_path):
    store = fill(make_candles("A", [1.0, 1.0]))
    for order_col, close, order_value in (
        ("last_seq", 2.0, 9),
        ("last_seq", 3.0, 8),
        ("fetch_id", 4.0, 1),
    ):
        updates_df = frame(spark, "candles", make_candles("A", [close])).withColumn(
            order_col, F.lit(order_value)
        )
        store.combining(DedupRule(CANDLE_KEY, {order_col: "desc"})).append(updates_df)
        closes = [
            row.close
            for row in Table(spark, str(tmp_path))
            .read(["A"])
            .orderBy("open_time")
            .collect()
        ]
        assert closes == [4.0 if order_col == "fetch_id" else 2.0, 1.0]


def test_failed_initial_write_is_not_visible_to_readers(spark, tmp_path):
    store = Table(spark, str(tmp_path), what="candle store")
    candles_df = frame(spark, "candles", make_candles("A", [1.0]))
    with pytest.raises(Exception, match="no space"):
        store.write(
            candles_df.filter(F.raise_error("no space").isNull()), clustered=True
        )
    with pytest.raises(FileNotFoundError, match="no finished candle store"):
        store.read()
    partial_write_df = store.layout.with_partitions(
        frame(spark, "candles", make_monthly_candles("B", [1.0]))
    )
    partial_write_df.write.mode("append").partitionBy(
        *SERIES_LAYOUT.partitions
    ).parquet(str(tmp_path))
    store.write(candles_df)
    assert_same_rows(store.read(), candles_df)


def test_plain_parquet_is_readable_but_never_overwritten(spark, tmp_path):
    candles_df = frame(spark, "candles", make_monthly_candles("007", [1.0]))
    candles_df.write.partitionBy(*SERIES_KEY).parquet(str(tmp_path / "plain"))
    plain_table = Table(spark, str(tmp_path / "plain"))
    assert_same_rows(
        plain_table.read(["007", "absent"]).select(*candles_df.columns), candles_df
    )
    with pytest.raises(ValueError, match="already holds other files"):
        plain_table.replace(candles_df)


@pytest.mark.parametrize(
    "target", ["/data/in", "file:/data/in/", "/data/in/out", "/data", "/data/x/../in"]
)
def test_rejects_overlapping_input_and_output_paths(spark, target):
    require_disjoint_paths(spark, "/data/in", "/data/in2")
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint_paths(spark, "/data/in", target)


def test_snapshot_store_exposes_only_committed_versions_and_prunes_only_its_own(
    spark, tmp_path
):
    SnapshotStore(spark, str(tmp_path)).write({"rows": spark.range(1)})
    snapshots = SnapshotStore(spark, str(tmp_path))
    for size in (2, 3):
        snapshots.write({"rows": spark.range(size)})
    with pytest.raises(Exception, match="no space"):
        snapshots.write(
            {
                "rows": spark.range(4),
                "more": spark.range(1).filter(F.raise_error("no space").isNull()),
            }
        )
    snapshots.prune(keep=1)
    assert (snapshots.latest().number, snapshots.read("rows").count()) == (2, 3)
    assert snapshots.latest(up_to=1).number == 0


def test_upsert_joins_only_existing_rows_in_updated_time_range(spark, fill):
    old_rows = make_candles("A", [1.0] * 50)
    new_rows = make_candles("A", [2.0] * 50)
    other_rows = make_candles("B", [1.0] * 50)
    store = fill(old_rows + other_rows, ONE_BUCKET)
    joined_row_counts = []

    def overlay_spy(existing_df, *args):
        joined_row_counts.append(existing_df.count())
        return overlay(existing_df, *args)

    with mock.patch("wickline.sources.table.overlay", overlay_spy):
        store.upsert(frame(spark, "candles", [new_rows[20], new_rows[22]]), CANDLE_KEY)
    assert joined_row_counts == [3]
    assert_same_rows(
        store.read(),
        table(
            "candles",
            [
                *old_rows[:20],
                new_rows[20],
                old_rows[21],
                new_rows[22],
                *old_rows[23:],
                *other_rows,
            ],
        ),
    )


def test_large_upsert_shuffles_only_when_rows_are_not_clustered(
    spark, fill, monkeypatch
):
    monkeypatch.setattr("wickline.sources.table._MIN_UNSHUFFLED_ROWS", 50)
    rows = make_candles("A", [1.0] * 100)
    store = fill(rows[10:])
    with written_plans() as plans:
        store.upsert(frame(spark, "candles", rows[:10]), CANDLE_KEY)
    assert ["Exchange" in plan for plan in plans] == [False]
    assert_same_rows(store.read(), table("candles", rows))
    daily_df = frame(
        spark, "candles", make_candles("A", [1.0] * 2_000, step=timedelta(days=1))
    )
    assert not store.lie_together(daily_df.repartition(30))


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, fill, tmp_path, chosen, codec
):
    with configured(spark, chosen):
        fill(make_candles("A", [1.0]))
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_parquet_files(tmp_path)
    } == {codec}
