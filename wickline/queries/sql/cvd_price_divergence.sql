-- uses: candle_features
WITH extremes AS (
    SELECT symbol, timeframe, open_time,
           CASE WHEN close > max(close) OVER earlier THEN 'bearish'
                WHEN close < min(close) OVER earlier THEN 'bullish' END AS divergence,
           close, feature_cvd,
           if(divergence = 'bearish', max(feature_cvd) OVER earlier, min(feature_cvd) OVER earlier) AS prior_cvd
    FROM candle_features
    WINDOW earlier AS (PARTITION BY symbol, timeframe ORDER BY open_time ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 20
)
SELECT * FROM extremes
WHERE (divergence = 'bearish' AND prior_cvd - feature_cvd > 1e-9 * abs(prior_cvd))
   OR (divergence = 'bullish' AND feature_cvd - prior_cvd > 1e-9 * abs(prior_cvd))
