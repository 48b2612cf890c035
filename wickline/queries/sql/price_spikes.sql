-- uses: candle_features
SELECT symbol, timeframe, open_time, close, diff, prior_atr, abs(diff) / prior_atr AS jump,
       sign(next_diff) = -sign(diff) AND abs(next_diff) >= abs(diff) / 2 AS reverted
FROM (
    SELECT *, lag(atr) OVER series AS prior_atr, lead(diff) OVER series AS next_diff
    FROM candle_features
    WINDOW series AS (PARTITION BY symbol, timeframe ORDER BY open_time)
)
WHERE prior_atr > 0 AND abs(diff) > 8 * prior_atr
