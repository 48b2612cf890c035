-- uses: cumulative_volume_delta, ema_distance, relative_strength_index, average_true_range
SELECT * EXCLUDE (true_range)
FROM candles
JOIN cumulative_volume_delta USING (symbol, timeframe, open_time)
JOIN ema_distance USING (symbol, timeframe, open_time)
JOIN relative_strength_index USING (symbol, timeframe, open_time)
JOIN average_true_range USING (symbol, timeframe, open_time)
