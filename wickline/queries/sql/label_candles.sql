-- uses: first_barrier_touch
SELECT candle_features.*, target FROM candle_features JOIN first_barrier_touch USING (symbol, timeframe, open_time)
