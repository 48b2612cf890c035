-- uses: first_barrier_touch
SELECT symbol, timeframe, open_time, horizon, target, horizon::BIGINT * step_seconds AS expected_seconds,
       (epoch_us(later_time) - epoch_us(open_time)) // 1000000 AS actual_seconds
FROM rows_ahead JOIN first_barrier_touch USING (symbol, timeframe, open_time, horizon) JOIN timeframes USING (timeframe)
WHERE ahead = horizon AND actual_seconds > expected_seconds
