-- uses: parse_candle_lines
SELECT * EXCLUDE (fault)
FROM parse_candle_lines
QUALIFY count(fault) OVER (PARTITION BY symbol, timeframe, archive_month) = 0
