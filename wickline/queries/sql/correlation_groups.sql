-- uses: correlated_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner FROM correlated_pairs
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM candles WHERE timeframe = '5m'
    UNION
    SELECT reachable.symbol, partner FROM reachable JOIN links ON member = links.symbol
)
SELECT reachable.symbol, min(member) AS group_symbol, count(*) AS group_size, count(partner) AS n_partners
FROM reachable LEFT JOIN links ON reachable.symbol = links.symbol AND member = partner
GROUP BY reachable.symbol
