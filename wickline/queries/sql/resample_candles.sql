SELECT symbol, timeframe, new_timeframe, time_bucket(to_seconds(length), open_time) AS bucket_time,
       first(open ORDER BY open_time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY open_time) FILTER (close IS NOT NULL) AS close,
       sum(volume::DOUBLE) AS volume, sum(taker_buy_base::DOUBLE) AS taker_buy_base,
       sum(number_of_trades)::BIGINT AS number_of_trades, count(*) AS n_candles,
       count(*) * step_seconds = length AS complete
FROM candles
JOIN timeframes USING (timeframe)
JOIN (VALUES ('1h', 3600), ('1d', 86400)) AS coarser(new_timeframe, length) ON step_seconds < length
GROUP BY symbol, timeframe, new_timeframe, bucket_time, step_seconds, length
