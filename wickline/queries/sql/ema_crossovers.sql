-- uses: exponential_means
WITH sided AS (
    SELECT symbol, timeframe, open_time, CASE WHEN fast.ema > slow.ema THEN 'up' ELSE 'down' END AS direction,
           fast.close, fast.ema AS ema_50, slow.ema AS ema_200
    FROM exponential_means AS fast JOIN exponential_means AS slow USING (symbol, timeframe, open_time)
    WHERE fast.span = 50 AND slow.span = 200 AND abs(fast.ema - slow.ema) > 1e-9 * abs(slow.ema)
)
SELECT * FROM sided QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol, timeframe ORDER BY open_time)
