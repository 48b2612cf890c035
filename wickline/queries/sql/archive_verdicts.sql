-- uses: typed_archive_lines
SELECT fetch_id, symbol, timeframe, archive_month, CASE
           WHEN http_status = 404 THEN 'missing'
           WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
           WHEN fetch_id IN (SELECT fetch_id FROM unreadable) THEN 'corrupt'
           WHEN count(line_no) = 0 THEN 'empty'
           WHEN count(fault) > 0 THEN 'bad_lines'
           ELSE 'ok'
       END AS verdict,
       count(line_no) AS n_lines, count(fault) AS n_bad,
       min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line, arg_min(fault, line_no) AS first_fault
FROM archives LEFT JOIN typed_archive_lines USING (fetch_id, symbol, timeframe, archive_month)
GROUP BY fetch_id, symbol, timeframe, archive_month, http_status
