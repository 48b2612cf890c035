-- uses: stream_parse_messages
WITH marked AS (
    SELECT symbol, received_at, kind,
           received_at > lag(received_at) OVER (PARTITION BY symbol ORDER BY received_at) + INTERVAL 10 MINUTE
               AS resumes
    FROM feed_messages JOIN stream_parse_messages USING (seq)
    WHERE kind <> 'invalid'
)
SELECT symbol, min(received_at) AS first_received, max(received_at) AS last_received, count(*) AS n_messages,
       count(*) FILTER (kind = 'closed') AS n_closed
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY symbol ORDER BY received_at) AS session_no FROM marked)
GROUP BY symbol, session_no
