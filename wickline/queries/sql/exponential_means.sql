-- The weights are counted from the start of a stretch of 100 spans, which keeps them finite.
WITH spanned AS (
    SELECT *, (span - 1) / (span + 1) AS decay, i // (100 * span) * (100 * span) AS stretch
    FROM (
        SELECT symbol, timeframe, open_time, close, unnest([20, 50, 200, 1000, 20000]) AS span,
               row_number() OVER (PARTITION BY symbol, timeframe ORDER BY open_time) - 1 AS i
        FROM candles
    )
), weighted AS (
    SELECT *, CASE WHEN close IS NOT NULL THEN pow(decay, stretch - i) END AS weight FROM spanned
), totals AS (
    SELECT symbol, timeframe, span, decay, stretch, sum(close * weight) AS closes, sum(weight) AS weights
    FROM weighted
    GROUP BY ALL
), older AS (
    SELECT symbol, timeframe, span, this.stretch,
           sum(earlier.closes * pow(decay, this.stretch - earlier.stretch)) AS closes,
           sum(earlier.weights * pow(decay, this.stretch - earlier.stretch)) AS weights
    FROM totals AS this JOIN totals AS earlier USING (symbol, timeframe, span, decay)
    WHERE earlier.stretch < this.stretch
    GROUP BY ALL
), means AS (
    SELECT symbol, timeframe, open_time, span, close, CASE WHEN close IS NOT NULL THEN
               (coalesce(closes, 0) + sum(close * weight) OVER so_far)
               / (coalesce(weights, 0) + sum(weight) OVER so_far)
           END AS ema
    FROM weighted LEFT JOIN older USING (symbol, timeframe, span, stretch)
    WINDOW so_far AS (PARTITION BY symbol, timeframe, span, stretch ORDER BY i)
)
SELECT *, (close - ema) / nullif(ema, 0) * 100 AS distance FROM means
