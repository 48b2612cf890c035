-- uses: stream_closed_candles
SELECT symbol, time_bucket(INTERVAL 15 MINUTE, open_time) - to_minutes(back) AS window_start, count(*) AS n_candles,
       sum(taker_buy_base) AS buy_volume, sum(volume - taker_buy_base) AS sell_volume, max(high) AS high,
       min(low) AS low, arg_max(close, open_time) AS close
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM stream_closed_candles)
GROUP BY ALL
