-- uses: barrier_rows
WITH settings AS (
    SELECT *
    FROM unnest([1, 1.5, 2, 3]::DOUBLE[]) AS pt(pt_multiplier), unnest([0.5, 1, 2]::DOUBLE[]) AS sl(sl_multiplier),
         (VALUES (8, 16), (6, 18)) AS horizons(fast_horizon, slow_horizon)
), outlook AS (
    SELECT *, list(close) OVER (
        PARTITION BY symbol, timeframe ORDER BY open_time ROWS BETWEEN 1 FOLLOWING AND 18 FOLLOWING) AS closes
    FROM barrier_rows
), levels AS (
    SELECT symbol, timeframe, settings.*, closes, if(volume > vol_mean, fast_horizon, slow_horizon) AS h,
           close + atr * pt_multiplier AS above, close - atr * sl_multiplier AS below
    FROM outlook, settings
), judged AS (
    SELECT *, list_filter(closes[:h], lambda later: later >= above OR later <= below)[1] AS touch,
           coalesce(len(closes), 0) >= h AS finished
    FROM levels
)
SELECT symbol, timeframe, pt_multiplier, sl_multiplier, fast_horizon, slow_horizon,
       count(*) FILTER (finished AND touch >= above) AS n_take_profit,
       count(*) FILTER (finished AND touch < above) AS n_stop_loss,
       count(*) FILTER (finished AND touch IS NULL) AS n_timeout, count(*) FILTER (NOT finished) AS n_unfinished
FROM judged
GROUP BY ALL
