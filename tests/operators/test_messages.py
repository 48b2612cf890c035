"""Tests for feed message decoding. All payloads are synthetic, and most are deliberately malformed."""

from tests.builders import time_at, frame, log, make_kline_payload
from wickline.operators.messages import decode

VALID_PAYLOAD = make_kline_payload("AAA", time_at(0), close="101")
LONG_DIGIT_STRING = "7" * 1200


def decode_payloads(spark, payloads):
    rows = decode(frame(spark, "feed_messages", log(payloads))).orderBy("seq").collect()
    return [(row.kind, row.symbol, row.close) for row in rows]


def test_payload_must_be_exactly_one_json_object(spark):
    suffixes = [
        "]}",
        "] {}",
        "]",
        " x",
        ",",
        ",{}",
        ',{"E":0}]',
        f",{VALID_PAYLOAD}]",
        VALID_PAYLOAD,
    ]
    malformed = [
        *(VALID_PAYLOAD + suffix for suffix in suffixes),
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD[:-1] + ',"z":[1',
        "",
        None,
    ]
    assert decode_payloads(spark, malformed) == [("invalid", None, None)] * len(
        malformed
    )
    assert decode_payloads(spark, [f" \n{VALID_PAYLOAD}\t\r\n"]) == [
        ("closed", "AAA", 101)
    ]


def test_accepts_numeric_literals_of_any_length(spark):
    valid = [
        f'{VALID_PAYLOAD[:-1]}, "z": {LONG_DIGIT_STRING}, "y": ["\\"{LONG_DIGIT_STRING}", -{LONG_DIGIT_STRING}.5e3, 1]}}',
        VALID_PAYLOAD.replace('"101"', "101." + "0" * 1200),
        make_kline_payload("AAA", time_at(0), close="101." + "0" * 1200),
    ]
    assert decode_payloads(
        spark, [*valid, make_kline_payload(LONG_DIGIT_STRING, time_at(0))]
    ) == [("closed", "AAA", 101)] * 3 + [("closed", LONG_DIGIT_STRING, 101)]
    malformed = [
        VALID_PAYLOAD.replace('"AAA"', LONG_DIGIT_STRING),
        f"{VALID_PAYLOAD[:-1]}, {LONG_DIGIT_STRING}: 1}}",
        f'{VALID_PAYLOAD[:-1]}, "z": 0{LONG_DIGIT_STRING}}}',
    ]
    assert decode_payloads(spark, malformed) == [("invalid", None, None)] * 3
