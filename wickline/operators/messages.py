"""Decoding of the live feed's JSON messages.

A message has the symbol in ``s``, the event time in ``E`` and the candle in ``k``. Some keys differ only
in case. The JSON parser is case-sensitive but column resolution is not, so the parsed fields are
renamed by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.numbers import any_of, in_float_range, parse_decimal
from wickline.functions.times import (
    MAX_EPOCH_MILLIS,
    floor_div,
    from_millis,
    micros_between,
)
from wickline.operators.joins import LookupTable
from wickline.schema import CANDLE_COLUMNS, LIVE_TIMEFRAME, MEASURE_COLUMNS

# The raw message schema and its renamed equivalent. A value of the wrong type is parsed as null, except that
# string fields accept any value as text. The symbol must be a JSON string, so it is parsed as a variant.
_RAW_MESSAGE_SCHEMA = """array<struct<s: variant, E: bigint, k: struct<
    t: bigint, x: boolean, n: int,
    o: string, h: string, l: string, c: string, v: string, V: string>>>"""
_RENAMED_MESSAGE_SCHEMA = """array<struct<symbol: variant, event_time: bigint, candle: struct<
    open_time: bigint, closed: boolean, number_of_trades: int,
    open: string, high: string, low: string, close: string, volume: string, taker_buy_base: string>>>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The parser rejects any message containing an unquoted number of a thousand digits, so such numbers are quoted first.
_MAX_NUMBER_LENGTH = 900
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_NUMBER_PATTERN = rf"[-0-9][-+.eE0-9]{{0,{_MAX_NUMBER_LENGTH}}}+(?![-+.eE0-9])"
_LONG_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|{_SHORT_NUMBER_PATTERN}|[^-"0-9]++)*+)({_NUMBER_PATTERN})(?!\s*+:)'

LIVE_KEY = ("symbol", "open_time")


def decode(messages: DataFrame) -> DataFrame:
    """Add ``kind`` (closed, forming or invalid) and the parsed fields, which are null for invalid messages.

    A valid message has a string symbol, a boolean closed flag and six decimals, quoted or not, in
    32-bit float range. Its timestamps and trade count are null unless they are plain integers in range.
    """
    fields = {
        "symbol": _parse_symbol(F.col("_message.symbol")),
        "open_time": _parse_epoch_millis("_message.candle.open_time"),
        "event_time": _parse_epoch_millis("_message.event_time"),
        **{
            name: parse_decimal(F.col(f"_message.candle.{name}"), "double")
            for name in MEASURE_COLUMNS
        },
        "number_of_trades": F.col("_message.candle.number_of_trades"),
    }
    is_closed = F.col("_message.candle.closed")
    is_invalid = (
        F.isnull("symbol")
        | is_closed.isNull()
        | any_of(~in_float_range(F.col(name)) for name in MEASURE_COLUMNS)
    )
    valid_fields = (f"if(kind = 'invalid', NULL, {name}) AS {name}" for name in fields)
    # The parser ignores anything after the first JSON value. To detect trailing content, wrap the payload in an
    # array followed by a sentinel that the payload cannot forge: its own hash.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["),
        _quote_long_numbers(F.col("payload")),
        F.lit(',{"E":'),
        sentinel,
        F.lit("}]"),
    )
    parsed = F.from_json(wrapped, _RAW_MESSAGE_SCHEMA, _STRICT_JSON_OPTIONS).cast(
        _RENAMED_MESSAGE_SCHEMA
    )
    is_single_object = (F.size("_values") == 2) & (
        F.get("_values", 1)["event_time"] == sentinel
    )
    return (
        messages.withColumn("_values", parsed)
        .withColumn("_message", F.when(is_single_object, F.get("_values", 0)))
        .withColumns(fields)
        .withColumn(
            "kind",
            F.when(is_invalid, "invalid")
            .when(is_closed, "closed")
            .otherwise("forming"),
        )
        # The generator blocks predicate pushdown, which would re-parse the JSON for each filter term.
        .select(
            *messages.columns,
            F.expr(f"inline_outer(array(struct(kind, {', '.join(valid_fields)})))"),
        )
    )


def subscribed_symbols(subscriptions: DataFrame) -> LookupTable:
    """Return a lookup of distinct subscribed symbols, uppercased to match the feed, with ``subscribed`` set to true."""
    symbols = subscriptions.select(
        F.upper("symbol").alias("symbol"), F.lit(True).alias("subscribed")
    )
    return LookupTable(symbols.distinct(), ["symbol"])


def decode_closing_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages that close a candle. Most payloads do not contain ``true`` and are skipped before parsing."""
    return (
        decode(messages.filter(F.col("payload").contains("true")))
        .filter("kind = 'closed'")
        .drop("payload")
    )


def closing_messages(messages: DataFrame, subscribed: LookupTable) -> DataFrame:
    """Return the decoded messages that close a candle of a subscribed symbol."""
    return subscribed.join(
        decode_closing_messages(messages), "left_semi", spread_by="seq"
    )


def closed_candles(messages: DataFrame) -> DataFrame:
    """Deduplicate closing messages to one candle per symbol and open time, with ``last_seq`` and ``n_messages``."""
    timestamped = messages.filter(F.col("open_time").isNotNull())
    return latest_versions(
        timestamped.withColumns({"last_seq": F.col("seq"), "n_messages": F.lit(1)})
    )


def latest_versions(candles: DataFrame) -> DataFrame:
    """Merge :func:`closed_candles` rows by key, keeping the last received values and summing the message counts."""
    latest = F.max_by(
        F.struct(*MEASURE_COLUMNS, "number_of_trades", "last_seq"), "last_seq"
    ).alias("latest")
    merged = candles.groupBy(*LIVE_KEY).agg(
        latest, F.sum("n_messages").alias("n_messages")
    )
    return merged.select(*LIVE_KEY, "latest.*", "n_messages")


def to_store_schema(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert live candles to the candle store schema, followed by ``extra_columns``."""
    downcast = candles.withColumns(
        {name: F.col(name).cast("float") for name in MEASURE_COLUMNS}
    )
    return downcast.withColumn("timeframe", F.lit(LIVE_TIMEFRAME)).select(
        *CANDLE_COLUMNS, *extra_columns
    )


def lag_millis() -> Column:
    """Return the delivery latency in milliseconds, rounded down. It can be negative if the sender's clock is ahead."""
    return floor_div(micros_between(F.col("event_time"), F.col("received_at")), 1_000)


def _quote_long_numbers(payload: Column) -> Column:
    quoted = F.regexp_replace(payload, _LONG_NUMBER_PATTERN, '$1"$2"')
    return F.when(F.octet_length(payload) > _MAX_NUMBER_LENGTH, quoted).otherwise(
        payload
    )


def _parse_symbol(raw_symbol: Column) -> Column:
    """Return the symbol if it was sent as a JSON string, excluding numbers quoted by :func:`_quote_long_numbers`."""
    text = raw_symbol.cast("string")
    is_long_number = (F.octet_length(text) > _MAX_NUMBER_LENGTH) & text.rlike(
        rf"\A{_NUMBER_PATTERN}\z"
    )
    was_unquoted = is_long_number & ~F.col("payload").contains(
        F.concat(F.lit('"'), text)
    )
    return F.when((F.schema_of_variant(raw_symbol) == "STRING") & ~was_unquoted, text)


def _parse_epoch_millis(field: str) -> Column:
    return F.when(F.col(field).between(0, MAX_EPOCH_MILLIS), from_millis(F.col(field)))
