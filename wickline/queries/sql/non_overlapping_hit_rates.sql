-- uses: first_barrier_touch
WITH RECURSIVE finished AS (
    SELECT * FROM first_barrier_touch WHERE outcome <> 'unfinished'
), linked AS MATERIALIZED (
    SELECT this.*, later.open_time AS next_time
    FROM finished AS this ASOF LEFT JOIN finished AS later
      ON this.symbol = later.symbol AND this.timeframe = later.timeframe AND this.exit_time < later.open_time
), chain AS (
    (SELECT * FROM linked QUALIFY open_time = min(open_time) OVER (PARTITION BY symbol, timeframe))
    UNION ALL
    SELECT linked.* FROM chain JOIN linked
      ON chain.symbol = linked.symbol AND chain.timeframe = linked.timeframe AND chain.next_time = linked.open_time
)
SELECT symbol, timeframe, count(*) AS n_links, count(*) FILTER (target = 1) AS n_take_profit,
       count(*) FILTER (target = -1) AS n_stop_loss, count(*) FILTER (target = 0) AS n_timeout,
       max(exit_time) AS last_exit_time, n_take_profit / nullif(n_take_profit + n_stop_loss, 0) AS hit_rate
FROM chain
GROUP BY symbol, timeframe
