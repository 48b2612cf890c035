WITH moves AS (
    SELECT symbol, timeframe, open_time,
           close::DOUBLE - lag(close) OVER (PARTITION BY symbol, timeframe ORDER BY open_time) AS diff,
           greatest(diff, 0) AS gain, greatest(-diff, 0) AS loss
    FROM candles
), means AS (
    SELECT *, CASE WHEN count(*) OVER recent = 14 THEN sum(gain) OVER recent / 14 END AS avg_gain,
           CASE WHEN count(*) OVER recent = 14 THEN sum(loss) OVER recent / 14 END AS avg_loss
    FROM moves
    WINDOW recent AS (PARTITION BY symbol, timeframe ORDER BY open_time ROWS 13 PRECEDING)
)
SELECT *, 100 - 100 / (1 + avg_gain / (avg_loss + 1e-10)) AS feature_rsi FROM means
