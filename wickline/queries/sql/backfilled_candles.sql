-- uses: missing_older_candles
SELECT * FROM candles UNION ALL SELECT * FROM missing_older_candles
