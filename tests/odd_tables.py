"""Generate a directory of edge-case input tables. All data, including the corrupted text, is synthetic."""

import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    STEP,
    make_fetch_record,
    make_csv_line,
    millis,
    make_kline_payload,
    make_candles,
    table,
    make_zip_bytes,
)

# The stored series span a DST gap (02:00 to 03:00), an hour that does not exist in the session time zone.
START_TIME = datetime(2024, 3, 9, 12)
STORED_ROWS = 260
LIVE_START_TIME = START_TIME + (STORED_ROWS - 3) * STEP
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)

SYMBOLS = ("AAA", "aaa", "007", "A/B C", "É_%41+")


def write(output_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        "candles": _generate_candles(rng),
        "archives": _generate_archives(rng),
        "csv_lines": _generate_csv_line_rows(rng),
        "feed_messages": _generate_messages(rng),
        "watchlist": [
            {"symbol": symbol, "timeframe": "5m"}
            for symbol in (*SYMBOLS[:4], "AAA", "NONE")
        ],
        "subscriptions": [
            {"symbol": symbol}
            for symbol in ("aaa", "Aaa", "007", "a/b c", "new", "short", "mute ")
        ],
        "timeframes": [
            {"timeframe": name, "step_seconds": step}
            for name, step in (("1s", 1), ("5m", 300), ("1d", 86_400))
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")


def _generate_random_walk(
    rng: random.Random, count: int, market_moves: list[float] | None = None
) -> list[float]:
    price, prices = 100.0, []
    for i in range(count):
        price += rng.gauss(0, 0.7) + (
            market_moves[i] if market_moves else rng.gauss(0, 1.2)
        )
        prices.append(round(price * 4) / 4)
    return prices


def _generate_candles(rng: random.Random) -> list[dict]:
    market_moves = [rng.gauss(0, 1.5) for _ in range(STORED_ROWS)]
    rows = [
        row
        for symbol in SYMBOLS
        for row in make_candles(
            symbol,
            _generate_random_walk(rng, STORED_ROWS, market_moves),
            start=START_TIME,
        )
    ]
    for burst in range(4):
        rows += make_candles(
            "AAA",
            _generate_random_walk(rng, 220),
            "1s",
            START_TIME - timedelta(days=130 * burst),
            timedelta(seconds=1),
        )
    rows += make_candles(
        "007",
        _generate_random_walk(rng, 40),
        "1d",
        datetime(1969, 12, 10),
        timedelta(days=1),
    )
    rows += make_candles(
        "007",
        _generate_random_walk(rng, 40),
        "7x",
        START_TIME,
        timedelta(microseconds=3),
    )
    for row in rows:
        row["volume"] = float(rng.choice([5, 10, 10, 15]))
        if rng.random() < 0.03:
            row[
                rng.choice(["open", "high", "low", "close", "volume", "taker_buy_base"])
            ] = None
        if rng.random() < 0.01:
            row |= rng.choice(
                [
                    {"volume": -1.0},
                    {"high": 1.0},
                    {"number_of_trades": -1},
                    {"open": 0.0},
                ]
            )
    rows[100] |= {"high": None, "low": None}
    rows[150]["close"] = 900.0
    rows[300]["open_time"] += timedelta(microseconds=1)
    del rows[400:409]

    trading_halt = {
        "high": 50.0,
        "low": 50.0,
        "volume": 0.0,
        "taker_buy_base": 0.0,
        "number_of_trades": 0,
    }
    rows += [
        row | trading_halt
        for row in make_candles("FLAT", [50.0] * 130, start=START_TIME)
    ]
    rows += make_candles(
        "ZERO", [0.0] * 20 + _generate_random_walk(rng, 20) + [0.0], start=START_TIME
    )
    rows += make_candles(
        "SHORT", _generate_random_walk(rng, 9), start=START_TIME
    ) + make_candles("BRIEF", _generate_random_walk(rng, 18), start=START_TIME)
    return rows


def _generate_lines(rng: random.Random, start: datetime, count: int) -> list[str]:
    return [
        make_csv_line(start + i * STEP, close)
        for i, close in enumerate(_generate_random_walk(rng, count))
    ]


def _generate_archives(rng: random.Random) -> list[dict]:
    valid_csv = "\r\n".join(_generate_lines(rng, LIVE_START_TIME, 5))
    uncompressed_zip = make_zip_bytes(valid_csv, compression=zipfile.ZIP_STORED)
    invalid_bodies = [
        None,
        b"<html>",
        make_zip_bytes(),
        make_zip_bytes(""),
        make_zip_bytes(b"\xff"),
        uncompressed_zip[:-9],
        uncompressed_zip.replace(b"100.0", b"100.1"),
    ]
    rows = [
        make_fetch_record(
            fetch_id, _generate_lines(rng, LIVE_START_TIME, 70), symbol, MARCH
        )
        for fetch_id, symbol in enumerate(SYMBOLS)
    ]
    rows += [
        make_fetch_record(
            10,
            make_zip_bytes(
                valid_csv + "\r\n\r\n  \r\n" + make_csv_line(LIVE_START_TIME, "1"),
                "not read",
            ),
            "AAA",
            MARCH,
        ),
        make_fetch_record(
            11,
            [
                make_csv_line(LIVE_START_TIME + 69 * STEP, "2"),
                make_csv_line(LIVE_START_TIME + 70 * STEP, ""),
            ],
            "AAA",
            APRIL,
        ),
        make_fetch_record(
            12,
            ["open_time,open", *_generate_lines(rng, LIVE_START_TIME, 3)],
            "007",
            APRIL,
        ),
        make_fetch_record(
            13, _generate_lines(rng, LIVE_START_TIME, 30), "FRESH", MARCH
        ),
        make_fetch_record(14, make_zip_bytes(valid_csv), "NONE", MARCH, status=500),
        make_fetch_record(15, None, "NONE", MARCH, status=404),
        make_fetch_record(16, None, "NONE", APRIL, status=None),
    ]
    return rows + [
        make_fetch_record(20 + month, body, "NONE", date(2023, month, 1))
        for month, body in enumerate(invalid_bodies, 1)
    ]


def _generate_csv_line_rows(rng: random.Random) -> list[dict]:
    backfill_start = START_TIME - 28 * STEP
    invalid_numbers = (
        "1e39",
        "12.5f",
        "NaN",
        "Infinity",
        "0x10",
        ".",
        "1e",
        "１２",
        "1\t",
    )
    lines_by_file = {
        ("AAA", MARCH): [
            *_generate_lines(rng, backfill_start, 30),
            None,
            "",
            "  ",
            make_csv_line(backfill_start, "+.5e1"),
            make_csv_line(backfill_start, " 5. "),
        ],
        ("AAA", APRIL): [
            make_csv_line(backfill_start, ""),
            make_csv_line(backfill_start - STEP, "", unused="révisé ✓"),
            make_csv_line(backfill_start - STEP, ""),
        ],
        ("SHORT", MARCH): _generate_lines(rng, backfill_start, 12),
        ("OLD", MARCH): [make_csv_line(-1), f"{millis(backfill_start)},1,2,3,4,5,,,+6"],
        ("007", MARCH): [
            make_csv_line(backfill_start),
            make_csv_line(backfill_start) + ",",
            make_csv_line(millis(backfill_start) * 1000),
            make_csv_line("1.0"),
            "1,2",
        ],
        ("007", APRIL): [
            *(make_csv_line(backfill_start, text) for text in invalid_numbers),
            make_csv_line(backfill_start, trades=2**31),
            make_csv_line(backfill_start, trades=""),
        ],
    }
    return [
        {
            "symbol": symbol,
            "timeframe": "5m",
            "archive_month": month,
            "line_no": 2 * i,
            "line_text": line,
        }
        for (symbol, month), lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for symbol in ("AAA", "aaa", "007", "A/B C", "NEW", "SHORT", "OTHER"):
        for i, close in enumerate(_generate_random_walk(rng, 48)):
            time = LIVE_START_TIME + i * STEP
            if symbol == "007" and 20 <= i < 24:
                continue
            messages.append(
                (
                    time + timedelta(minutes=2, microseconds=i),
                    make_kline_payload(symbol, time, "100", closed=False),
                )
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                delay = timedelta(minutes=rng.choice([5] * 12 + [17]))
                overrides = rng.choice(
                    [{}] * 6 + [{"v": 20}, {"v": "1.5e1"}, {"n": None}, {"h": "102"}]
                )
                messages.append(
                    (
                        time + delay,
                        make_kline_payload(symbol, time, str(close), **overrides),
                    )
                )
    malformed = [
        None,
        "",
        "[]",
        "7",
        '{"result":null}',
        make_kline_payload("AAA", START_TIME)[:-1],
        make_kline_payload("AAA", START_TIME) * 2,
    ]
    malformed += [
        make_kline_payload("AAA", START_TIME) + suffix for suffix in (",1", "]", " x")
    ] + [make_kline_payload("AAA", START_TIME).replace('"', "'")]
    malformed += [
        f"[{make_kline_payload('AAA', START_TIME)}]",
        make_kline_payload("AAA", START_TIME, t="1")[:-1],
        make_kline_payload("AAA", START_TIME)[:-2] + ",}}",
    ]
    malformed += [
        make_kline_payload(5, START_TIME),
        make_kline_payload("AAA", START_TIME, closed="true"),
    ]
    malformed += [
        make_kline_payload("AAA", START_TIME, close)
        for close in (None, "", " 1", "NaN", "1e39", True, [1])
    ]
    invalid_time_or_trades = [
        make_kline_payload("AAA", START_TIME, t=time)
        for time in (None, "1", "", 1.0, -1, 10**16, 10**30, [1], {"x": 1})
    ]
    invalid_time_or_trades += [
        make_kline_payload("AAA", START_TIME, n=trades) for trades in ("3", 2**31)
    ]
    messages += [
        (LIVE_START_TIME + timedelta(minutes=7 * index), payload)
        for index, payload in enumerate(malformed + invalid_time_or_trades)
    ]
    messages.sort(key=lambda message: message[0])
    return [
        {"seq": 3 * seq - 50, "received_at": time, "payload": payload}
        for seq, (time, payload) in enumerate(messages)
    ]
