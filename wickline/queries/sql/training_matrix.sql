-- uses: judged_rows
SELECT symbol, timeframe, open_time, row_index, COLUMNS('^feature_'), (target + 1)::INTEGER AS label FROM judged_rows
