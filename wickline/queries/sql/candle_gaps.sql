WITH neighbours AS (
    SELECT symbol, timeframe, step_seconds::BIGINT * 1000000 AS step, open_time AS first_after,
           lag(open_time) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) AS last_before
    FROM candles JOIN timeframes USING (timeframe)
)
SELECT symbol, timeframe, last_before, first_after,
       (epoch_us(first_after) - epoch_us(last_before) + step - 1) // step - 1 AS n_missing
FROM neighbours
WHERE epoch_us(first_after) - epoch_us(last_before) > step
