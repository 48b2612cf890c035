"""Extract downloaded ZIP archives into numbered text lines.

Spark has no ZIP codec, so decompression runs in Python tasks. These emit text chunks of about 1 MiB,
which Spark rebalances and splits into lines. A longer line is never split across chunks.
A line that exceeds Spark's size limit fails the job, since it does not imply that the archive is corrupt.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.schema import MONTH_KEY

HTTP_OK = 200
HTTP_NOT_FOUND = 404

_CHUNK_BYTES = 2**20
# Arrow and Spark both require a single value to be smaller than 2 GiB.
_MAX_LINE_BYTES = 2**31 - 4 * _CHUNK_BYTES
_CHUNK_FIELDS = [pa.field("first_line", pa.int64()), pa.field("text", pa.string())]
# Errors raised by archives that are corrupt, encrypted, compressed with an unsupported method, or not UTF-8.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only spaces."""
    return line.isNull() | (F.trim(line) == "")


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Return the lines of each archive's first member, including blank lines, with at least one row per fetch.

    A failed fetch or a corrupt archive produces a single row with a null ``line_no``.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("zip_bytes"))
    fetches = archives.select("fetch_id", *MONTH_KEY, "http_status")
    schema = (
        StructType(list(fetches.schema)).add("first_line", "long").add("text", "string")
    )
    chunks = archives.select(*fetches.columns, body.alias("body")).mapInArrow(
        _unzip_batches, schema
    )
    return (
        chunks.hint("rebalance")
        .select(
            *fetches.columns,
            "first_line",
            F.posexplode_outer(F.split("text", r"\r?\n")),
        )
        .selectExpr(*fetches.columns, "first_line + pos AS line_no", "col AS line_text")
    )


def archive_lines(archives: DataFrame) -> DataFrame:
    """Return the non-blank lines of all readable archives. ``line_no`` is 1-based and counts blank lines too."""
    lines = unpack_archives(archives.filter(F.col("http_status") == HTTP_OK)).filter(
        ~is_blank(F.col("line_text"))
    )
    return lines.select("fetch_id", "line_no", *MONTH_KEY, "line_text")


def iter_text_chunks(body: bytes) -> Iterator[tuple[int | None, str | None]]:
    """Iterate over the archive's first member as ``(first_line, text)`` chunks of complete lines.

    An unreadable archive produces a single ``(None, None)``. The checksum is only verified at the end of
    the member, so a full validation pass runs before any chunk is emitted.
    """
    try:
        for _ in _pieces(body):
            pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return iter([(None, None)])
    return _pieces(body)


def _unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fetches = batch.drop_columns("body")
        schema = pa.schema([*fetches.schema, *_CHUNK_FIELDS])
        rows, buffered_size = [], 0
        for fetch, body in zip(fetches.to_pylist(), batch["body"], strict=True):
            for first_line, text in iter_text_chunks(body.as_py() or b""):
                rows.append({**fetch, "first_line": first_line, "text": text})
                buffered_size += len(text or "")
                if buffered_size >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _pieces(body: bytes) -> Iterator[tuple[int, str]]:
    with zipfile.ZipFile(io.BytesIO(body)) as archive, archive.open(
        archive.infolist()[0]
    ) as member:
        first_line = 1
        while True:
            chunk = member.read(_CHUNK_BYTES) + member.readline(_MAX_LINE_BYTES)
            if len(chunk) == _CHUNK_BYTES + _MAX_LINE_BYTES:
                raise MemoryError(
                    f"{member.name} has a line that is too long for Spark to hold."
                )
            yield first_line, chunk.decode("utf-8")
            if len(chunk) < _CHUNK_BYTES:
                return
            first_line += chunk.count(b"\n")
