import io
import time
import urllib.error
import urllib.request
from datetime import date

import pytest

from tests.builders import (
    FEBRUARY,
    JANUARY,
    time_at,
    frame,
    make_csv_line,
    make_zip_bytes,
)
from wickline.operators.cleaning import clean_archives
from wickline.plans.ingest import download_archives
from wickline.sources import download
from wickline.sources.inputs import read_input

ARCHIVE_URL = "https://archive.example/A B#.zip"


class FakeResponse(io.BytesIO):
    """Stub HTTP response; these tests make no network connections."""

    status = 200


class SlowResponse(FakeResponse):
    def read1(self, size):
        time.sleep(0.05)
        return b"x"


def test_manifest_has_one_entry_per_series_and_month(spark):
    watchlist_df = frame(
        spark, "watchlist", [{"symbol": "a%s b", "timeframe": "5m"}] * 2
    )
    manifest_df = download.build_manifest(
        watchlist_df, "https://mirror.example/", date(2023, 12, 9), JANUARY
    )
    assert sorted(row.url for row in manifest_df.collect()) == [
        "https://mirror.example/a%s b/5m/a%s b-5m-2023-12.zip",
        "https://mirror.example/a%s b/5m/a%s b-5m-2024-01.zip",
    ]


def test_ingest_uses_latest_download(spark, tmp_path):
    mirror_file = tmp_path / "mirror/A #?/5m/A #?-5m-2024-01.zip"
    mirror_file.parent.mkdir(parents=True)
    watchlist_df = frame(spark, "watchlist", [{"symbol": "A #?", "timeframe": "5m"}])
    manifest_df = download.build_manifest(
        watchlist_df, str(tmp_path / "mirror"), JANUARY, FEBRUARY
    )
    archives_path = str(tmp_path / "archives")
    for close in (1, 2):
        mirror_file.write_bytes(make_zip_bytes(make_csv_line(time_at(0), close)))
        statuses_df = download_archives(manifest_df, archives_path).select(
            "archive_month", "http_status"
        )
        assert dict(statuses_df.collect()) == {JANUARY: 200, FEBRUARY: 404}
    archives_df = read_input(spark, archives_path, "archives")
    assert archives_df.select("fetch_id").distinct().count() == 4
    assert [row.close for row in clean_archives(archives_df).candles.collect()] == [2]


def test_fetch_percent_encodes_url(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: FakeResponse(url.encode())
    )
    assert download.try_fetch(ARCHIVE_URL, 5) == (
        200,
        b"https://archive.example/A%20B%23.zip",
    )


@pytest.mark.parametrize(
    ("error", "status"),
    [
        (urllib.error.HTTPError(ARCHIVE_URL, 429, "", {}, None), 429),
        (urllib.error.URLError(""), None),
    ],
)
def test_fetch_failure_returns_status_instead_of_raising(monkeypatch, error, status):
    def raise_error(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert download.try_fetch(ARCHIVE_URL, 5) == (status, None)


def test_fetch_times_out_on_slow_unbounded_response(monkeypatch):
    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: SlowResponse())
    assert download.try_fetch(ARCHIVE_URL, 0.3) == (None, None)
