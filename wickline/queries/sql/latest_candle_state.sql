-- uses: stream_parse_messages
SELECT symbol, open, high, low, close, volume, taker_buy_base
FROM (SELECT DISTINCT upper(symbol) AS symbol FROM subscriptions)
LEFT JOIN (
    SELECT * FROM stream_parse_messages WHERE kind = 'closed' QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
) USING (symbol)
