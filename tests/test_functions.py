from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import millis, make_inferred_df
from wickline.functions import numbers, times


def evaluate(spark, column_fn, values):
    df = make_inferred_df(spark, [{"value": value} for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
    ]
    expected_hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert evaluate(session, times.from_millis, map(millis, timestamps)) == timestamps
    assert (
        evaluate(
            session, lambda ts: times.floor_time(ts, times.SECONDS_PER_HOUR), timestamps
        )
        == expected_hours
    )
    assert evaluate(session, times.month_start, timestamps) == [
        date(2024, 3, 1),
        date(1969, 12, 1),
    ]


def test_floor_div_is_exact_over_full_int64_range(spark):
    values = [-(2**63), -7, -6, -1, 0, 5, 2**63 - 1]
    assert evaluate(spark, lambda value: times.floor_div(value, 6), values) == [
        value // 6 for value in values
    ]


def test_parse_decimal_accepts_only_decimal_literals(spark):
    cases = {"1": 1, "-1.": -1, "+.5": 0.5, "2E+1": 20}
    cases |= dict.fromkeys(
        ["", ".", "1\n", " 1", "1d", "1_0", "NaN", "inf", "0x1p3", "٣"]
    )
    assert evaluate(
        spark, lambda text: numbers.parse_decimal(text, "double"), cases
    ) == list(cases.values())


def test_millionths_rounds_half_away_from_zero(spark):
    cases = {0.0078125: 7_813, -0.0078125: -7_813, 1.0000004: 1_000_000, 1e15: 1e21}
    assert evaluate(spark, numbers.millionths, cases) == list(cases.values())
