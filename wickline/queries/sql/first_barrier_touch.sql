-- uses: rows_ahead
WITH exits AS (
    SELECT symbol, timeframe, open_time, min(ahead) AS rows_held, min(later_time) AS exit_time,
           arg_min(later_close, ahead) AS exit_close
    FROM rows_ahead
    WHERE full_horizon AND (later_close >= take_profit OR later_close <= stop_loss OR ahead = horizon)
    GROUP BY ALL
)
SELECT symbol, timeframe, open_time, horizon,
       CASE WHEN exit_close >= take_profit THEN 1 WHEN exit_close <= stop_loss THEN -1 ELSE 0 END::BIGINT AS target,
       if(full_horizon, ['stop_loss', 'timeout', 'take_profit'][target + 2], 'unfinished') AS outcome,
       rows_held, exit_time, exit_close
FROM barrier_levels LEFT JOIN exits USING (symbol, timeframe, open_time)
