-- uses: first_barrier_touch
WITH touches AS (
    SELECT symbol, timeframe, open_time, arg_min(CASE
               WHEN later_high < take_profit THEN 'stop_loss' WHEN later_low > stop_loss THEN 'take_profit' ELSE 'both'
           END, ahead) AS touch
    FROM rows_ahead
    WHERE ahead <= horizon AND (later_high >= take_profit OR later_low <= stop_loss)
    GROUP BY ALL
)
SELECT symbol, timeframe, target, coalesce(touch, 'timeout') AS intrabar_outcome, count(*) AS n_rows
FROM first_barrier_touch LEFT JOIN touches USING (symbol, timeframe, open_time)
WHERE outcome <> 'unfinished'
GROUP BY ALL
