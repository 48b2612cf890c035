-- uses: stream_parse_messages
WITH history AS (
    SELECT symbol, max(open_time) AS stored_until FROM candles WHERE timeframe = '5m' GROUP BY symbol
)
SELECT symbol, '5m' AS timeframe, open_time, open::FLOAT AS open, high::FLOAT AS high, low::FLOAT AS low,
       close::FLOAT AS close, volume::FLOAT AS volume, coalesce(number_of_trades, 0) AS number_of_trades,
       taker_buy_base::FLOAT AS taker_buy_base, seq
FROM stream_parse_messages LEFT JOIN history USING (symbol)
WHERE kind = 'closed' AND subscribed AND open_time IS NOT NULL
WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY (open_time <= greatest(stored_until, max(open_time) OVER earlier)) IS NOT TRUE
