-- uses: sound_file_lines
SELECT * EXCLUDE (archive_month, line_no)
FROM sound_file_lines
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY archive_month, line_no) = 1
