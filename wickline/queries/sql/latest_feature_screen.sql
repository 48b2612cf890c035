-- uses: candle_features
WITH latest AS (
    SELECT symbol, open_time, close, feature_dist_ema_200, feature_rsi, atr / nullif(close, 0) * 100 AS atr_percent,
           open_time < max(open_time) OVER () - INTERVAL 1 HOUR AS stale
    FROM candle_features
    WHERE timeframe = '5m'
    QUALIFY open_time = max(open_time) OVER (PARTITION BY symbol)
)
SELECT *, CASE WHEN NOT stale THEN rank() OVER (PARTITION BY stale ORDER BY round(feature_dist_ema_200, 6) DESC) END
              AS trend_rank
FROM latest
