-- uses: training_matrix with candles from merged_candles as merged_matrix, fold_sizes
SELECT symbol, timeframe, open_time, label
FROM merged_matrix
JOIN (SELECT symbol, timeframe, max(open_time) AS stored_until FROM candles GROUP BY ALL) USING (symbol, timeframe)
SEMI JOIN fold_sizes USING (symbol, timeframe)
WHERE open_time > stored_until
