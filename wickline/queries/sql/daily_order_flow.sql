-- uses: cumulative_volume_delta
SELECT symbol, timeframe, open_time::DATE AS flow_date, count(*) AS n_candles,
       sum(taker_buy_base::DOUBLE) AS buy_volume, sum(volume::DOUBLE - taker_buy_base) AS sell_volume,
       buy_volume / nullif(sum(volume::DOUBLE), 0) AS buy_share, arg_max(feature_cvd, open_time) AS closing_cvd
FROM candles JOIN cumulative_volume_delta USING (symbol, timeframe, open_time)
WHERE volume_delta IS NOT NULL
GROUP BY symbol, timeframe, flow_date
