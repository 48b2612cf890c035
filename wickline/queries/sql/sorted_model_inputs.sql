-- uses: candle_features
SELECT timeframe, feature_name, list(input ORDER BY input) AS sorted
FROM (UNPIVOT candle_features ON COLUMNS('^feature_') INTO NAME feature_name VALUE input)
GROUP BY ALL
