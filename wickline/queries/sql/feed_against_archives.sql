-- uses: stream_closed_candles, archived_candles
WITH feed AS (
    SELECT symbol, open_time, [open, high, low, close, volume, taker_buy_base]::FLOAT[] AS live
    FROM stream_closed_candles
), archive AS (
    SELECT symbol, open_time, [open, high, low, close, volume, taker_buy_base] AS published
    FROM archived_candles
    JOIN (SELECT symbol, min(open_time) AS earliest, max(open_time) AS latest FROM feed GROUP BY ALL) USING (symbol)
    WHERE timeframe = '5m' AND open_time BETWEEN earliest AND latest
)
SELECT symbol, open_time,
       CASE WHEN published IS NULL THEN 'feed_only' WHEN live IS NULL THEN 'archive_only'
            WHEN live = published THEN 'equal' ELSE 'differs' END AS finding,
       CASE WHEN live IS NOT NULL AND published IS NOT NULL
            THEN len(list_filter(range(1, 7), lambda i: live[i] IS DISTINCT FROM published[i]))::INTEGER
       END AS n_differences,
       live[4] AS feed_close, published[4] AS archive_close
FROM feed FULL JOIN archive USING (symbol, open_time)
