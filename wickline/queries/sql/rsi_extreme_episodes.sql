-- uses: candle_features
WITH zoned AS (
    SELECT *, CASE WHEN feature_rsi >= 70 THEN 'overbought' WHEN feature_rsi <= 30 THEN 'oversold' END AS rsi_zone
    FROM candle_features
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time)
              - row_number() OVER (PARTITION BY symbol, timeframe, rsi_zone ORDER BY open_time) AS run
    FROM zoned
)
SELECT symbol, timeframe, min(open_time) AS first_time, max(open_time) AS last_time, rsi_zone, count(*) AS n_rows,
       CASE rsi_zone WHEN 'overbought' THEN max(feature_rsi) ELSE min(feature_rsi) END AS extreme_rsi,
       arg_max(close, open_time)::DOUBLE - arg_min(close, open_time) AS price_change
FROM runs
WHERE rsi_zone IS NOT NULL
GROUP BY symbol, timeframe, rsi_zone, run
