-- uses: candle_features
SELECT open_time, count(*) AS n_symbols, count(*) FILTER (feature_dist_ema_200 > 1e-9) AS n_above_ema,
       count(*) FILTER (diff > 0) AS n_rising, count(*) FILTER (diff < 0) AS n_falling,
       count(*) FILTER (volume_delta > 0) AS n_net_bought, median(feature_rsi) AS median_rsi
FROM candle_features
WHERE timeframe = '5m'
GROUP BY open_time
