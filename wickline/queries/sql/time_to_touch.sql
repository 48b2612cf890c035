-- uses: first_barrier_touch
SELECT timeframe, horizon, rows_ahead, count(*) FILTER (rows_held >= rows_ahead) AS n_waiting,
       count(*) FILTER (rows_held = rows_ahead AND target = 1) AS n_take_profit,
       count(*) FILTER (rows_held = rows_ahead AND target = -1) AS n_stop_loss,
       count(*) FILTER (rows_held <= rows_ahead AND target <> 0) / count(*) AS touched_share
FROM (SELECT *, unnest(generate_series(1, horizon))::INTEGER AS rows_ahead FROM first_barrier_touch)
WHERE outcome <> 'unfinished'
GROUP BY ALL
