WITH filled AS (
    SELECT symbol, timeframe, date_trunc('month', open_time)::DATE AS month_start,
           count(*) AS n, count(DISTINCT open_time::DATE) AS days
    FROM candles
    GROUP BY ALL
), life AS (
    SELECT symbol, timeframe,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM filled
    GROUP BY symbol, timeframe
)
SELECT symbol, timeframe, month_start, coalesce(n, 0) AS n_candles, coalesce(days, 0) AS n_days,
       day(last_day(month_start)) * 86400 // step_seconds AS n_expected, n_candles / n_expected AS coverage
FROM life LEFT JOIN filled USING (symbol, timeframe, month_start) JOIN timeframes USING (timeframe)
