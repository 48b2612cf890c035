from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import frame, make_candles, table
from tests.comparing import assert_same_rows
from wickline.operators.indicators import candle_features
from wickline.plans.datasets import build_labels
from wickline.plans.ingest import import_flat_files
from wickline.schema import CANDLE_VALUE_COLUMNS
from wickline.sources.flat_files import read_flat_files
from wickline.sources.table import Table

FILES = {
    "AAA_5m_raw.parquet": make_candles(
        "AAA", [1.0, None], start=datetime(2024, 3, 10, 2, 30, 0, 1)
    ),
    "A_B+%2F%C3%89_1d_raw.parquet": make_candles(
        "A_B+/É", [2.0], "1d", datetime(1969, 1, 1)
    ),
    "_5m_raw.parquet": make_candles("", [3.0, None]),
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "flat").mkdir()
    (tmp_path / "flat/notes.txt").write_text("Not a table.")
    for file_name, rows in FILES.items():
        candles = table("candles", rows)
        timestamps = candles["open_time"].cast(pa.timestamp("ns"))
        pq.write_table(
            candles.select(CANDLE_VALUE_COLUMNS).add_column(0, "timestamp", timestamps),
            tmp_path / "flat" / file_name,
        )
    return str(tmp_path / "flat")


def test_series_keys_are_parsed_from_file_names(spark, folder, tmp_path):
    store = Table(spark, str(tmp_path / "store"))
    import_flat_files(folder, store)
    assert_same_rows(
        store.read().drop("source_file"), table("candles", sum(FILES.values(), []))
    )
    assert {row.source_file for row in store.read().collect()} == set(FILES)


def test_missing_symbols_are_skipped(spark, folder):
    assert {
        row.symbol for row in read_flat_files(spark, folder, ["AAA", "ZZZ"]).collect()
    } == {"AAA"}


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder of candle files"):
        read_flat_files(spark, str(tmp_path / "absent"))
