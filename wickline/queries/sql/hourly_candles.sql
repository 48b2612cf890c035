-- uses: resample_candles
SELECT symbol, timeframe, bucket_time AS open_time, open, high, low, close, volume, number_of_trades, taker_buy_base
FROM resample_candles
WHERE timeframe = '5m' AND new_timeframe = '1h'
