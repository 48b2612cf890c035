-- uses: candle_indicators
SELECT * EXCLUDE (row_index) FROM candle_indicators WHERE COLUMNS(*) IS NOT NULL
