-- uses: winning_archive_lines
SELECT * EXCLUDE (fetch_id) FROM winning_archive_lines
