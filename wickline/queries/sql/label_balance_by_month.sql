-- uses: label_candles
SELECT CASE grouping(timeframe, symbol, month_start)
           WHEN 0 THEN 'month' WHEN 1 THEN 'series' WHEN 3 THEN 'timeframe' ELSE 'all' END AS grain,
       timeframe, symbol, month_start, count(*) AS n_rows, count(*) FILTER (target = -1) AS n_down,
       count(*) FILTER (target = 0) AS n_flat, count(*) FILTER (target = 1) AS n_up,
       greatest(n_down, n_flat, n_up) / n_rows AS majority_share
FROM (SELECT *, date_trunc('month', open_time)::DATE AS month_start FROM label_candles)
GROUP BY ROLLUP (timeframe, symbol, month_start)
HAVING count(*) > 0
