-- uses: label_candles
WITH sides AS (
    SELECT symbol, timeframe, fold, if(open_time < start + INTERVAL 12 MONTH, 'train', 'test') AS fold_role,
           count(*) AS n_rows, count(*) FILTER (target = -1) AS n_down, count(*) FILTER (target = 0) AS n_flat,
           count(*) FILTER (target = 1) AS n_up
    FROM label_candles
    JOIN (SELECT fold, DATE '2023-01-01' + to_months(3 * (fold - 1)) AS start FROM unnest([1, 2, 3, 4]) AS folds(fold))
      ON open_time >= start AND open_time < start + INTERVAL 15 MONTH
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY symbol, timeframe, fold) = 2 AS usable FROM sides
