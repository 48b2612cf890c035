-- uses: stream_live_features, fold_sizes
SELECT symbol, open_time, seq, close + 2 * atr AS take_profit, close - atr AS stop_loss,
       symbol IN (SELECT symbol FROM fold_sizes WHERE timeframe = '5m') AS has_model
FROM stream_live_features
