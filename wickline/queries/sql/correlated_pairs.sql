WITH priced AS (
    SELECT symbol, open_time, close::DOUBLE AS close FROM candles WHERE timeframe = '5m' AND close > 0
), log_returns AS (
    SELECT this.symbol, this.open_time, ln(this.close / earlier.close) AS change
    FROM priced AS this
    JOIN priced AS earlier ON this.symbol = earlier.symbol AND this.open_time = earlier.open_time + INTERVAL 5 MINUTE
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_common, corr(a.change, b.change) AS correlation
FROM log_returns AS a JOIN log_returns AS b ON a.open_time = b.open_time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING n_common >= 100 AND correlation >= 0.5 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
