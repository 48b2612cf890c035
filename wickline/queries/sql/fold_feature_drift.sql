-- uses: walk_forward_folds
WITH inputs AS (
    UNPIVOT (
        SELECT symbol, timeframe, fold, fold_role, COLUMNS('^feature_')
        FROM walk_forward_folds JOIN candle_features USING (symbol, timeframe, open_time)
    ) ON COLUMNS('^feature_') INTO NAME feature_name VALUE input
), trained AS (
    SELECT symbol, timeframe, fold, feature_name, min(input) AS train_min, max(input) AS train_max,
           avg(input) AS train_mean, 1e-9 * greatest(1, max(abs(input))) AS margin
    FROM inputs
    WHERE fold_role = 'train'
    GROUP BY ALL
)
SELECT symbol, timeframe, fold, feature_name, train_min, train_max, train_mean, avg(input) AS test_mean,
       count(*) AS n_test, count(*) FILTER (train_min - input > margin OR input - train_max > margin) AS n_outside
FROM inputs JOIN trained USING (symbol, timeframe, fold, feature_name)
WHERE fold_role = 'test'
GROUP BY ALL
