SELECT *
FROM (
    SELECT symbol, timeframe, open_time, unnest([
        CASE WHEN open::DOUBLE + high + low + close + volume + taker_buy_base IS NULL THEN 'null_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range' END,
        CASE WHEN volume < 0 OR taker_buy_base < 0 OR number_of_trades < 0 THEN 'negative_amount' END,
        CASE WHEN taker_buy_base > volume THEN 'taker_above_volume' END,
        CASE WHEN epoch_us(open_time) % (step_seconds::BIGINT * 1000000) <> 0 THEN 'off_grid' END
    ]) AS rule_name
    FROM candles LEFT JOIN timeframes USING (timeframe)
)
WHERE rule_name IS NOT NULL
