-- uses: parse_candle_lines with csv_lines from unzipped_as_csv_lines as typed
SELECT * REPLACE (line_no[2] AS line_no), line_no[1] AS fetch_id FROM typed
