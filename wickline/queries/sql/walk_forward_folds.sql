-- uses: judged_rows
SELECT symbol, timeframe, open_time, fold, if(row_index < (fold + 3) * b, 'train', 'test') AS fold_role,
       row_index, target
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, timeframe) // 8 AS b, unnest([1, 2, 3, 4]) AS fold FROM judged_rows)
WHERE row_index >= (fold - 1) * b AND row_index < (fold + 4) * b
