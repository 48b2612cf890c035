-- uses: walk_forward_folds
SELECT symbol, timeframe, open_time, fold, (target + 1)::INTEGER AS label
FROM walk_forward_folds
WHERE fold_role = 'test'
