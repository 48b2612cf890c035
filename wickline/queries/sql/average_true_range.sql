WITH ranges AS (
    SELECT symbol, timeframe, open_time,
           greatest(high::DOUBLE - low, abs(high::DOUBLE - previous), abs(low::DOUBLE - previous)) AS true_range
    FROM (SELECT *, lag(close) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) AS previous FROM candles)
)
SELECT *, CASE WHEN count(true_range) OVER recent = 14 THEN sum(true_range) OVER recent / 14 END AS atr
FROM ranges
WINDOW recent AS (PARTITION BY symbol, timeframe ORDER BY open_time ROWS 13 PRECEDING)
