-- uses: candle_features with candles from hourly_candles as hourly, candle_features
SELECT fine.symbol, fine.open_time, fine.feature_rsi, hourly.open_time AS hour_time,
       hourly.feature_rsi AS hourly_rsi, hourly.ema_200 AS hourly_ema_200, hourly.atr AS hourly_atr
FROM candle_features AS fine
ASOF LEFT JOIN hourly
  ON fine.symbol = hourly.symbol AND fine.open_time + INTERVAL 5 MINUTE >= hourly.open_time + INTERVAL 1 HOUR
WHERE fine.timeframe = '5m'
