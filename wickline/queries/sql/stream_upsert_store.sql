-- uses: stream_parse_messages
WITH versions AS (
    SELECT *, NULL::BIGINT AS last_seq FROM candles
    UNION ALL
    SELECT symbol, '5m', open_time, open::FLOAT, high::FLOAT, low::FLOAT, close::FLOAT, volume::FLOAT,
           number_of_trades, taker_buy_base::FLOAT, seq
    FROM stream_parse_messages
    WHERE kind = 'closed' AND subscribed AND open_time IS NOT NULL AND number_of_trades IS NOT NULL
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY last_seq DESC NULLS LAST) = 1
