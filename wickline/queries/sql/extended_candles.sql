-- uses: accepted_live_candles
SELECT * FROM candles WHERE timeframe = '5m' UNION ALL SELECT * EXCLUDE (seq) FROM accepted_live_candles
