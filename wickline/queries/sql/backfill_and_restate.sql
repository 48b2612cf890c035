-- uses: label_candles with candles from backfilled_candles as restated, label_candles
WITH moves AS (
    SELECT symbol, timeframe, count(original.target) AS n_before, count(restated.target) AS n_after,
           count(*) FILTER (original.target <> restated.target) AS n_relabelled,
           arg_max(original.feature_cvd, original.open_time) AS last_cvd_before,
           arg_max(restated.feature_cvd, restated.open_time) AS last_cvd_after
    FROM label_candles AS original FULL JOIN restated USING (symbol, timeframe, open_time)
    GROUP BY ALL
)
SELECT symbol, timeframe, n_added, coalesce(n_before, 0) AS n_before, coalesce(n_after, 0) AS n_after,
       coalesce(n_relabelled, 0) AS n_relabelled, last_cvd_before, last_cvd_after
FROM (SELECT symbol, timeframe, count(*) AS n_added FROM missing_older_candles GROUP BY ALL)
LEFT JOIN moves USING (symbol, timeframe)
