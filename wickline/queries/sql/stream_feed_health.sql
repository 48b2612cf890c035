-- uses: stream_parse_messages
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS n_messages,
       count(*) FILTER (kind = 'closed') AS n_closed, count(*) FILTER (kind = 'forming') AS n_forming,
       count(*) FILTER (kind = 'invalid') AS n_invalid, count(DISTINCT symbol) AS n_symbols,
       floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT AS max_lag_ms
FROM feed_messages JOIN stream_parse_messages USING (seq)
GROUP BY ALL
