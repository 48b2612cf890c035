-- uses: exponential_means
SELECT symbol, timeframe, open_time, ema AS ema_200, distance AS feature_dist_ema_200
FROM exponential_means
WHERE span = 200
