-- uses: tested_rows
SELECT symbol, timeframe, class AS label, count(*) FILTER (tested.label = class) AS n_actual
FROM (SELECT *, unnest([0, 1, 2]) AS class FROM tested_rows) AS tested
GROUP BY symbol, timeframe, class
