-- uses: archived_candles
WITH stored AS (
    SELECT * FROM archived_candles UNION ALL SELECT * FROM candles ANTI JOIN archived_candles USING (symbol, timeframe)
)
SELECT symbol, timeframe,
       if(written, if(n_old > 0, 'replaced', 'created'), if(n_old > 0, 'kept', 'no_data')) AS action,
       coalesce(n_old, 0) AS n_before, count(open_time) AS n_candles,
       min(open_time) AS first_time, max(open_time) AS last_time
FROM (SELECT symbol, timeframe FROM archives UNION SELECT * FROM watchlist)
FULL JOIN (SELECT symbol, timeframe, count(*) AS n_old FROM candles GROUP BY ALL) USING (symbol, timeframe)
LEFT JOIN (SELECT DISTINCT symbol, timeframe, true AS written FROM archived_candles) USING (symbol, timeframe)
LEFT JOIN stored USING (symbol, timeframe)
GROUP BY ALL
