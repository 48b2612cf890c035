-- uses: judged_rows
SELECT symbol, timeframe, span, count(*) AS n_rows, avg(abs(distance)) AS mean_abs_distance,
       CASE WHEN least(stddev_pop(distance), stddev_pop(target)) >= 1e-9 THEN corr(distance, target) END
           AS target_correlation
FROM judged_rows JOIN exponential_means USING (symbol, timeframe, open_time)
WHERE full_horizon AND distance IS NOT NULL
GROUP BY ALL
