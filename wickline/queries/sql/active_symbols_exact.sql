WITH active AS (SELECT open_time::DATE AS day, symbol FROM candles WHERE number_of_trades > 0)
SELECT day, count(*) AS n_candles, count(DISTINCT symbol) AS symbols_day,
       (SELECT count(DISTINCT symbol) FROM active WHERE day BETWEEN today.day - 29 AND today.day) AS symbols_30_days
FROM active AS today
GROUP BY day
