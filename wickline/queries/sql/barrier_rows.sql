-- uses: barrier_levels
SELECT * FROM candle_features JOIN barrier_levels USING (symbol, timeframe, open_time)
