"""Builders for small test input tables. All symbols, prices and messages are synthetic."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wickline.schema import INPUT_SCHEMAS
from wickline.session import configured

START = datetime(2024, 1, 1)
STEP = timedelta(minutes=5)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "float": pa.float32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}


def table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in INPUT_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(table(table_name, rows), INPUT_SCHEMAS[table_name])


def make_inferred_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with an inferred schema, using TIMESTAMP_NTZ for timestamps."""
    with configured(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def time_at(index: int) -> datetime:
    return START + index * STEP


def millis(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_candles(
    symbol: str, closes: Sequence[float | None], timeframe="5m", start=START, step=STEP
) -> list[dict]:
    """Build candles with high = close + 1, low = close - 1, a volume of 10 and a taker buy volume of 6."""
    return [
        {
            "symbol": symbol,
            "timeframe": timeframe,
            "open_time": start + index * step,
            "open": close,
            "high": None if close is None else close + 1,
            "low": None if close is None else close - 1,
            "close": close,
            "volume": 10.0,
            "number_of_trades": 7,
            "taker_buy_base": 6.0,
        }
        for index, close in enumerate(closes)
    ]


def make_csv_line(
    time: datetime | object,
    close: object = "100.5",
    trades: object = 7,
    unused: str = "0",
) -> str:
    epoch = millis(time) if isinstance(time, datetime) else time
    return f"{epoch},100.0,101.0,99.0,{close},10.0,0,1005.0,{trades},6.0,603.0,{unused}"


def make_zip_bytes(
    *members: str | bytes, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with descending member names, so that stored order differs from name order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"{9 - index}.csv", member)
    return buffer.getvalue()


def make_fetch_record(
    fetch_id: int,
    body: bytes | Sequence[str] | None,
    symbol="AAA",
    month=JANUARY,
    status=200,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "timeframe": "5m",
        "archive_month": month,
        "fetched_at": START,
        "http_status": status,
        "zip_bytes": (
            make_zip_bytes("\n".join(body)) if isinstance(body, list) else body
        ),
    }


def make_kline_payload(
    symbol: object,
    open_time: datetime,
    close: object = "101",
    closed: object = True,
    **overrides,
) -> str:
    candle = {
        "t": millis(open_time),
        "x": closed,
        "n": 3,
        "o": "100",
        "h": "103",
        "l": "99",
        "c": close,
    }
    candle |= {"v": "10.5", "V": "4.25", "T": 1, "L": 2} | overrides
    return json.dumps(
        {"e": "kline", "E": millis(open_time + STEP), "s": symbol, "k": candle}
    )


def log(payloads: Iterable[str | None], first_seq: int = 1) -> list[dict]:
    return [
        {"seq": seq, "received_at": time_at(seq), "payload": payload}
        for seq, payload in enumerate(payloads, first_seq)
    ]
