"""Column groups and schemas shared by every job.

A *series* is one ``(symbol, timeframe)`` pair. Timestamps are timezone-naive and in UTC. Prices and volumes are
stored as 32-bit floats and cast to double before any arithmetic.
"""

SERIES_KEY = ("symbol", "timeframe")
CANDLE_KEY = (*SERIES_KEY, "open_time")
MONTH_KEY = (*SERIES_KEY, "archive_month")
FOLD_KEY = (*SERIES_KEY, "fold")

PRICE_COLUMNS = ("open", "high", "low", "close")
MEASURE_COLUMNS = (*PRICE_COLUMNS, "volume", "taker_buy_base")
CANDLE_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "number_of_trades", "taker_buy_base")
CANDLE_COLUMNS = (*CANDLE_KEY, *CANDLE_VALUE_COLUMNS)

INDICATOR_COLUMNS = (
    "volume_delta",
    "feature_cvd",
    "ema_200",
    "feature_dist_ema_200",
    "diff",
    "gain",
    "loss",
    "avg_gain",
    "avg_loss",
    "feature_rsi",
    "atr",
)
FEATURE_COLUMNS = (*CANDLE_COLUMNS, *INDICATOR_COLUMNS)
LABEL_COLUMNS = (*FEATURE_COLUMNS, "target")

# Every column with this prefix is a model input.
FEATURE_PREFIX = "feature_"

# The live feed and the cross-market reports use five-minute candles.
LIVE_TIMEFRAME = "5m"
LIVE_STEP_SECONDS = 300

INPUT_SCHEMAS = {
    "candles": (
        "symbol string, timeframe string, open_time timestamp_ntz, open float, high float, low float, "
        "close float, volume float, number_of_trades int, taker_buy_base float"
    ),
    "archives": (
        "fetch_id bigint, symbol string, timeframe string, archive_month date, "
        "fetched_at timestamp_ntz, http_status int, zip_bytes binary"
    ),
    "csv_lines": "symbol string, timeframe string, archive_month date, line_no bigint, line_text string",
    "feed_messages": "seq bigint, received_at timestamp_ntz, payload string",
    "watchlist": "symbol string, timeframe string",
    "subscriptions": "symbol string",
    "timeframes": "timeframe string, step_seconds int",
}
