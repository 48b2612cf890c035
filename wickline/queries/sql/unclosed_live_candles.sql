-- uses: stream_parse_messages
SELECT symbol, open_time, count(*) AS n_updates, max(seq) AS last_seq, arg_max(close, seq) AS last_close,
       arg_max(volume, seq) AS last_volume, open_time < newest AS overdue
FROM (SELECT *, max(open_time) OVER (PARTITION BY symbol) AS newest FROM stream_parse_messages)
WHERE open_time IS NOT NULL
GROUP BY symbol, open_time, newest
HAVING bool_and(kind = 'forming')
