-- uses: candle_features
SELECT symbol, timeframe, open_time, row_index, CASE
           WHEN row_index < 13 THEN 'warm_up'
           WHEN open::DOUBLE + high + low + close + volume + taker_buy_base IS NULL THEN 'null_input'
           WHEN diff IS NULL THEN 'no_previous_close'
           WHEN atr IS NULL THEN 'no_atr'
           ELSE 'zero_ema'
       END AS reason
FROM candle_indicators ANTI JOIN candle_features USING (symbol, timeframe, open_time)
