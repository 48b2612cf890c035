-- uses: tested_rows
SELECT symbol, timeframe, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_up,
       sum((exit_close::DOUBLE - close) / atr) AS total
FROM judged_rows SEMI JOIN tested_rows USING (symbol, timeframe, open_time)
WHERE full_horizon AND atr <> 0
GROUP BY ALL
