-- uses: stream_parse_messages
WITH compared AS (
    SELECT seq, symbol, open_time, [open, high, low, close, volume, taker_buy_base] AS numbers,
           lag(numbers) OVER (PARTITION BY symbol, open_time ORDER BY seq) AS previous,
           max(open_time) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newest_before
    FROM stream_parse_messages
    WHERE kind = 'closed' AND open_time IS NOT NULL
)
SELECT seq, symbol, open_time, newest_before,
       CASE WHEN previous IS NULL THEN 'late' WHEN previous = numbers THEN 'repeat' ELSE 'correction' END AS finding,
       open_time < newest_before AS rewinds_state
FROM compared
WHERE open_time <= newest_before
