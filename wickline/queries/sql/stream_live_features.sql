-- uses: candle_features with candles from extended_candles as extended
SELECT symbol, open_time, seq, extended.close, feature_cvd, ema_200, feature_dist_ema_200, feature_rsi, atr
FROM extended JOIN accepted_live_candles USING (symbol, open_time)
