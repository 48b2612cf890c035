-- uses: rows_ahead
-- Tries all 1,000 multipliers against the best close up to and including the first stop.
WITH marked AS (
    SELECT *, min(ahead) FILTER (later_close <= stop_loss) OVER (PARTITION BY symbol, timeframe, open_time) AS stop
    FROM rows_ahead
    WHERE full_horizon AND ahead <= horizon
), peaks AS (
    SELECT symbol, timeframe, open_time, close, atr, stop, max(later_close) AS peak
    FROM marked
    WHERE ahead <= coalesce(stop, horizon)
    GROUP BY ALL
), counts AS (
    SELECT symbol, timeframe, m, count(*) AS n_rows, count(*) FILTER (peak >= close + atr * m) AS wins,
           count(stop) FILTER (peak < close + atr * m) AS stops
    FROM peaks, (SELECT unnest(generate_series(1, 1000)) / 100 AS m)
    GROUP BY ALL
), least_rare AS (
    SELECT symbol, timeframe, min(m) AS pt_multiplier, arg_min(wins, m) AS n_take_profit,
           arg_min(stops, m) AS n_stop_loss, arg_min(n_rows - wins - stops, m) AS n_timeout
    FROM counts
    WHERE 3 * wins <= n_rows
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT symbol, timeframe, n_rows FROM counts) LEFT JOIN least_rare USING (symbol, timeframe)
