-- uses: label_candles
WITH newest AS (
    SELECT * FROM label_candles
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time DESC) <= 15
)
SELECT symbol, timeframe, open_time,
       row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time)::INTEGER AS tail_no, close, target
FROM newest
