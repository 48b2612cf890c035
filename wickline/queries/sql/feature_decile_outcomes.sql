-- uses: judged_rows
WITH inputs AS (
    UNPIVOT (SELECT timeframe, target, COLUMNS('^feature_') FROM judged_rows WHERE full_horizon)
    ON COLUMNS('^feature_') INTO NAME feature_name VALUE input
), placed AS (
    SELECT *, rank() OVER (PARTITION BY timeframe, feature_name ORDER BY round(input, 6)) - 1 AS smaller,
           count(*) OVER (PARTITION BY timeframe, feature_name) AS n
    FROM inputs
)
SELECT timeframe, feature_name, (1 + 10 * smaller // n)::INTEGER AS decile, count(*) AS n_rows,
       count(*) FILTER (target = -1) AS n_down, count(*) FILTER (target = 0) AS n_flat,
       count(*) FILTER (target = 1) AS n_up, avg(target) AS mean_target
FROM placed
GROUP BY ALL
