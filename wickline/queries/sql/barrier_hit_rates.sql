-- uses: first_barrier_touch
SELECT symbol, timeframe, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_take_profit,
       count(*) FILTER (target = -1) AS n_stop_loss, count(*) FILTER (outcome = 'timeout') AS n_timeout,
       count(*) FILTER (outcome = 'unfinished') AS n_unfinished,
       n_take_profit / nullif(n_take_profit + n_stop_loss, 0) AS hit_rate
FROM first_barrier_touch
GROUP BY symbol, timeframe
