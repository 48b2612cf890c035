-- uses: stream_parse_messages
SELECT date_trunc('hour', received_at) AS hour_start, kind,
       list_sort(list(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000))) AS sorted
FROM feed_messages JOIN stream_parse_messages USING (seq)
WHERE event_time IS NOT NULL
GROUP BY ALL
