SELECT symbol, timeframe, open_time, row_number() OVER series - 1 AS row_index, volume_delta,
       CASE WHEN volume_delta IS NOT NULL THEN sum(volume_delta) OVER series END AS feature_cvd
FROM (SELECT *, taker_buy_base::DOUBLE - (volume::DOUBLE - taker_buy_base) AS volume_delta FROM candles)
WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY open_time)
