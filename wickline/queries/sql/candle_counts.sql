WITH stored AS (
    SELECT symbol, timeframe, count(*) AS n,
           count(*) - count(open::DOUBLE + high + low + close + volume + taker_buy_base) AS incomplete,
           min(open_time) AS first_time, max(open_time) AS last_time
    FROM candles
    GROUP BY symbol, timeframe
)
SELECT symbol, timeframe, coalesce(listed, false) AS on_watchlist, coalesce(n, 0) AS n_candles,
       coalesce(incomplete, 0) AS n_incomplete, first_time, last_time
FROM stored FULL JOIN (SELECT DISTINCT symbol, timeframe, true AS listed FROM watchlist) USING (symbol, timeframe)
