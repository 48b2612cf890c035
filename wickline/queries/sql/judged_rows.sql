-- uses: first_barrier_touch
SELECT * FROM barrier_rows JOIN first_barrier_touch USING (symbol, timeframe, open_time, horizon)
