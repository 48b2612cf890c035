-- uses: walk_forward_folds
WITH majority AS (
    SELECT symbol, timeframe, fold, (target + 1)::INTEGER AS majority_label
    FROM walk_forward_folds
    WHERE fold_role = 'train'
    GROUP BY symbol, timeframe, fold, target
    QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, fold ORDER BY count(*) DESC, target) = 1
), tested AS (
    SELECT symbol, timeframe, fold, majority_label, count(*) AS n_test,
           count(*) FILTER (target + 1 = majority_label) AS n_correct, n_correct / n_test AS accuracy
    FROM walk_forward_folds JOIN majority USING (symbol, timeframe, fold)
    WHERE fold_role = 'test'
    GROUP BY symbol, timeframe, fold, majority_label
)
SELECT *, avg(accuracy) OVER (PARTITION BY symbol, timeframe) AS mean_accuracy FROM tested
