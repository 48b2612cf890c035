-- DuckDB forgives a comma before a closing bracket; JSON does not.
WITH parsed AS (
    SELECT seq, CASE WHEN json_valid(payload) AND NOT regexp_matches(bare, ',\s*[]}]') THEN payload END::JSON AS j
    FROM (SELECT *, regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g') AS bare FROM feed_messages)
), extracted AS (
    SELECT seq, j,
           list_transform(json_extract_string(j, ['$.k.o', '$.k.h', '$.k.l', '$.k.c', '$.k.v', '$.k.V']), lambda x:
               CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND isfinite(TRY_CAST(x AS FLOAT)) THEN TRY_CAST(x AS DOUBLE) END) AS numbers,
           list_transform(json_extract(j, ['$.k.t', '$.E', '$.k.n']), lambda x:
               CASE WHEN json_type(x) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(x AS BIGINT) END) AS integers
    FROM parsed
), valid AS (
    SELECT seq, if((j ->> '$.k.x') = 'true', 'closed', 'forming') AS kind, j ->> '$.s' AS symbol,
           (j ->> '$.s') IN (SELECT upper(symbol) FROM subscriptions) AS subscribed,
           epoch_ms(CASE WHEN integers[1] BETWEEN 0 AND 9223372036854 THEN integers[1] END) AS open_time,
           epoch_ms(CASE WHEN integers[2] BETWEEN 0 AND 9223372036854 THEN integers[2] END) AS event_time,
           numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume,
           numbers[6] AS taker_buy_base, TRY_CAST(integers[3] AS INTEGER) AS number_of_trades
    FROM extracted
    WHERE json_type(j, '$.s') = 'VARCHAR' AND json_type(j, '$.k.x') = 'BOOLEAN' AND list_count(numbers) = 6
)
SELECT seq, coalesce(kind, 'invalid') AS kind, valid.* EXCLUDE (seq, kind) FROM parsed LEFT JOIN valid USING (seq)
