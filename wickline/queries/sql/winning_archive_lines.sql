-- uses: archive_verdicts
SELECT * EXCLUDE (archive_month, line_no, fault)
FROM typed_archive_lines
WHERE fetch_id IN (SELECT fetch_id FROM archive_verdicts WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY symbol, timeframe, open_time ORDER BY archive_month, fetch_id DESC, line_no) = 1
