-- uses: candle_features
WITH numbered AS (
    SELECT *, row_number() OVER series - 1 AS row_index, count(*) OVER (PARTITION BY symbol, timeframe) AS n,
           sum(volume::DOUBLE) OVER (series ROWS 19 PRECEDING) / 20 AS recent_volume
    FROM candle_features
    WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY open_time)
)
SELECT symbol, timeframe, open_time, row_index, CASE WHEN row_index >= 19 THEN recent_volume END AS vol_mean,
       if(volume > vol_mean, 8, 16) AS horizon, row_index + horizon < n AS full_horizon,
       close + 2 * atr AS take_profit, close - atr AS stop_loss
FROM numbered
