"""Brute-force reference implementations used to verify the library's results."""

import io
import zipfile
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq

from wickline.schema import MEASURE_COLUMNS, MONTH_KEY


def compute_indicators(candles: Sequence[dict]) -> list[dict]:
    """Compute the features and ATR for one time-ordered candle series, returning only complete rows."""
    rows, gains, losses, true_ranges = [], [], [], []
    cvd = weighted_close_sum = weight_sum = 0.0
    prev_close = None
    for candle in candles:
        _, high, low, close, volume, buy_volume = (
            candle[name] for name in MEASURE_COLUMNS
        )
        if None not in (volume, buy_volume):
            cvd += buy_volume - (volume - buy_volume)
        weighted_close_sum = weighted_close_sum * 199 / 201 + (close or 0)
        weight_sum = weight_sum * 199 / 201 + (close is not None)
        change = 0 if None in (close, prev_close) else close - prev_close
        gains.append(max(change, 0))
        losses.append(max(-change, 0))
        close_gaps = [
            abs(price - prev_close)
            for price in (high, low)
            if None not in (price, prev_close)
        ]
        true_ranges.append(
            max(
                close_gaps + ([] if None in (high, low) else [high - low]), default=None
            )
        )
        if (
            len(true_ranges) >= 14
            and None not in (*candle.values(), prev_close, *true_ranges[-14:])
            and weighted_close_sum
        ):
            ema = weighted_close_sum / weight_sum
            rsi = 100 - 100 / (
                1 + sum(gains[-14:]) / 14 / (sum(losses[-14:]) / 14 + 1e-10)
            )
            features = {
                "feature_cvd": cvd,
                "feature_dist_ema_200": (close - ema) / ema * 100,
                "feature_rsi": rsi,
            }
            rows.append(candle | features | {"atr": sum(true_ranges[-14:]) / 14})
        prev_close = close
    return rows


def target(rows: Sequence[dict], index: int) -> int:
    """Return the triple-barrier label for the feature row at ``index`` in a single series."""
    row, recent_volumes = (
        rows[index],
        [row["volume"] for row in rows[: index + 1]][-20:],
    )
    horizon = (
        8
        if len(recent_volumes) == 20 and row["volume"] > sum(recent_volumes) / 20
        else 16
    )
    upper = row["close"] + 2 * row["atr"]
    lower = row["close"] - row["atr"]
    future_closes = [future_row["close"] for future_row in rows[index + 1 :][:horizon]]
    barrier_hits = [
        1 if close >= upper else -1
        for close in future_closes
        if not lower < close < upper
    ]
    return barrier_hits[0] if barrier_hits and len(future_closes) == horizon else 0


def unzip_archives(data_dir: str) -> dict[str, pa.Table]:
    """Return the archives' non-blank lines (``unzipped``) and the ids of corrupt fetches (``unreadable``)."""
    lines, unreadable_ids = [], []
    for fetch in pq.read_table(
        f"{data_dir}/archives.parquet", filters=[("http_status", "=", 200)]
    ).to_pylist():
        text = _read_first_zip_member(fetch["zip_bytes"])
        if text is None:
            unreadable_ids.append(fetch["fetch_id"])
            continue
        month_key = {name: fetch[name] for name in MONTH_KEY}
        for line_no, line in enumerate(text.replace("\r\n", "\n").split("\n"), start=1):
            if line.strip(" "):
                lines.append(
                    {
                        "fetch_id": fetch["fetch_id"],
                        "line_no": line_no,
                        **month_key,
                        "line_text": line,
                    }
                )
    return {
        "unzipped": pa.Table.from_pylist(lines),
        "unreadable": pa.table({"fetch_id": unreadable_ids}),
    }


def _read_first_zip_member(zip_bytes: bytes | None) -> str | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        return archive.read(archive.infolist()[0]).decode()
    except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
        return None
