-- uses: archive_manifest, archive_verdicts
SELECT symbol, timeframe, archive_month, count(verdict) AS n_attempts, arg_max(verdict, fetch_id) AS last_verdict,
       CASE WHEN n_attempts = 0 THEN 'fetch' WHEN last_verdict = 'missing' THEN 'skip' ELSE 'retry' END AS action
FROM (
    SELECT symbol, timeframe, archive_month FROM archive_manifest
    EXCEPT SELECT symbol, timeframe, archive_month FROM archive_verdicts WHERE verdict = 'ok'
    EXCEPT SELECT symbol, timeframe, date_trunc('month', open_time)::DATE FROM candles
) LEFT JOIN archive_verdicts USING (symbol, timeframe, archive_month)
GROUP BY symbol, timeframe, archive_month
