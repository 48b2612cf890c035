-- uses: stream_parse_messages
SELECT symbol, open_time, open, high, low, close, volume, taker_buy_base, number_of_trades, seq AS last_seq,
       count(*) OVER candle AS n_messages
FROM stream_parse_messages
WHERE kind = 'closed' AND subscribed AND open_time IS NOT NULL
WINDOW candle AS (PARTITION BY symbol, open_time)
QUALIFY seq = max(seq) OVER candle
