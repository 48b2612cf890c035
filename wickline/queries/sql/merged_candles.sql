-- uses: archived_candles
WITH same AS (SELECT * FROM archived_candles INTERSECT SELECT * FROM candles),
     differing AS (SELECT * FROM archived_candles EXCEPT SELECT * FROM same)
SELECT *, 'kept' AS action FROM candles ANTI JOIN archived_candles USING (symbol, timeframe, open_time)
UNION ALL SELECT *, 'unchanged' FROM same
UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN candles USING (symbol, timeframe, open_time)
UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN candles USING (symbol, timeframe, open_time)
