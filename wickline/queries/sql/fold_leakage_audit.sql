-- uses: walk_forward_folds
WITH starts AS (
    SELECT symbol, timeframe, fold, min(open_time) AS test_start
    FROM walk_forward_folds
    WHERE fold_role = 'test'
    GROUP BY ALL
)
SELECT symbol, timeframe, fold, test_start, count(*) AS n_train,
       count(*) FILTER (later_time >= test_start) AS n_reaching, count(*) FILTER (exit_time >= test_start) AS n_leaking
FROM walk_forward_folds
JOIN starts USING (symbol, timeframe, fold)
JOIN first_barrier_touch USING (symbol, timeframe, open_time)
LEFT JOIN (SELECT * FROM rows_ahead WHERE ahead = horizon) USING (symbol, timeframe, open_time)
WHERE fold_role = 'train'
GROUP BY ALL
