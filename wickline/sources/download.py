"""Build the manifest of monthly archives for a watchlist and download them on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from http.client import HTTPException
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.schema import MONTH_KEY, SERIES_KEY
from wickline.session import shuffle_partitions
from wickline.sources.archives import HTTP_NOT_FOUND, HTTP_OK

# The exchange's archive URL layout and the default date range for research.
BASE_URL = "https://archive.example/klines"
ARCHIVE_PATH_TEMPLATE = "%1$s/%2$s/%1$s-%2$s-%3$04d-%4$02d.zip"
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2024, 12, 1)

TIMEOUT_SECONDS = 20.0
WEB_SCHEMES = ("http://", "https://")

_FETCH_RESULT_FIELDS = [
    pa.field("fetched_at", pa.timestamp("us")),
    pa.field("http_status", pa.int32()),
    pa.field("zip_bytes", pa.binary()),
]


def with_url(months: DataFrame, base_url: str) -> DataFrame:
    """Add the archive URL for each series and month. Symbol and timeframe are not URL-encoded."""
    path = F.format_string(
        ARCHIVE_PATH_TEMPLATE,
        *SERIES_KEY,
        F.year("archive_month"),
        F.month("archive_month"),
    )
    return months.withColumn("url", F.concat(F.lit(base_url.rstrip("/") + "/"), path))


def build_manifest(
    watchlist: DataFrame,
    base_url: str = BASE_URL,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Return one row per distinct watchlist series and calendar month, with the archive URL."""
    first = first_month.replace(day=1)
    last = last_month.replace(day=1)
    if first > last:
        raise ValueError(
            f"The first month, {first:%Y-%m}, is after the last, {last:%Y-%m}."
        )
    months = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return with_url(
        watchlist.select(*SERIES_KEY)
        .distinct()
        .withColumn("archive_month", F.explode(months)),
        base_url,
    )


def fetch_archives(manifest: DataFrame, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Fetch each manifest entry without retries, returning ``fetched_at``, ``http_status`` and ``zip_bytes``.

    ``url`` is either an HTTP(S) URL or a path in a file system mirror, where a missing file maps to status 404.
    The status is null after a timeout or any other failure; failed fetches do not fail the job.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema(
                [*batch.drop_columns("url").schema, *_FETCH_RESULT_FIELDS]
            )
            for entry in batch.to_pylist():
                status, body = try_fetch(entry["url"], timeout)
                result = {
                    "fetched_at": datetime.now(UTC),
                    "http_status": status,
                    "zip_bytes": body,
                }
                yield pa.RecordBatch.from_pylist([entry | result], schema)

    output_schema = StructType(list(manifest.select(*MONTH_KEY).schema))
    output_schema.add("fetched_at", "timestamp_ntz").add("http_status", "integer").add(
        "zip_bytes", "binary"
    )
    partitioned = manifest.select(*MONTH_KEY, "url").repartition(
        shuffle_partitions(manifest.sparkSession), *MONTH_KEY
    )
    return partitioned.mapInArrow(fetch_partition, output_schema)


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Report whether each archive was fetched and, if so, its size and SHA-256 digest. Content is not validated."""
    return fetches.select(
        *MONTH_KEY,
        F.col("http_status").eqNullSafe(HTTP_OK).alias("fetched"),
        F.length("zip_bytes").cast("long").alias("n_bytes"),
        F.sha2("zip_bytes", 256).alias("sha256"),
    )


def try_fetch(url: str, timeout: float) -> tuple[int | None, bytes | None]:
    """Fetch ``url`` once, within a total of ``timeout`` seconds, and return the status and body."""
    # A socket timeout only applies per read, so run the transfer in a thread to enforce an overall deadline.
    pool = ThreadPoolExecutor(max_workers=1)
    try:
        return pool.submit(_http_get, url, timeout).result(timeout)
    except urllib.error.HTTPError as error:
        return error.code, None
    except (FileNotFoundError, NotADirectoryError):
        return HTTP_NOT_FOUND, None
    except (OSError, HTTPException, ValueError):
        return None, None
    finally:
        pool.shutdown(wait=False)


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (``/a b``, ``file:/a``, ``hdfs://host/a``) with PyArrow, for use in Python tasks."""
    parts = urlsplit(path)
    scheme = {"": "file", "s3a": "s3"}.get(parts.scheme, parts.scheme)
    raw_path = path.removeprefix(f"{parts.scheme}:").removeprefix(f"//{parts.netloc}")
    return FileSystem.from_uri(f"{scheme}://{parts.netloc}{quote(raw_path)}")


def _http_get(url: str, timeout: float) -> tuple[int, bytes]:
    if not url.startswith(WEB_SCHEMES):
        file_system, path = resolve_file_system(url)
        with file_system.open_input_file(path) as file:
            return HTTP_OK, file.read()
    deadline = time.monotonic() + timeout
    body = bytearray()
    with urllib.request.urlopen(quote(url, safe=":/@"), timeout=timeout) as response:
        while chunk := response.read1(2**20):
            if time.monotonic() > deadline:
                raise TimeoutError(url)
            body += chunk
        return response.status, bytes(body)
