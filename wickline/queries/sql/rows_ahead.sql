-- uses: barrier_rows
-- Every feature row with each of the 18 rows that follow it.
SELECT entry.*, later.open_time AS later_time, later.close AS later_close, later.high AS later_high,
       later.low AS later_low
FROM (SELECT *, unnest(generate_series(1, 18))::INTEGER AS ahead FROM barrier_rows) AS entry
JOIN barrier_rows AS later
  ON later.symbol = entry.symbol AND later.timeframe = entry.timeframe AND later.row_index = entry.row_index + ahead
