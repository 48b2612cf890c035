-- uses: sound_file_lines
SELECT symbol, timeframe, open_time, count(*) AS n_copies, count(DISTINCT archive_month) AS n_files,
       count(DISTINCT (open, high, low, close, volume, number_of_trades, taker_buy_base)) AS n_versions,
       min(archive_month) AS kept_month, first(line_no ORDER BY archive_month, line_no) AS kept_line_no
FROM sound_file_lines
GROUP BY symbol, timeframe, open_time
HAVING count(*) > 1
