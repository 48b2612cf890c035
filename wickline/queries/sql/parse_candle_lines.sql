WITH split AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda field: trim(field, ' ')) AS f
    FROM csv_lines
    WHERE trim(line_text, ' ') <> ''
), judged AS (
    SELECT *, CASE
        WHEN len(f) > 12 THEN 'fields'
        WHEN (regexp_full_match(f[1], '[+-]?[0-9]+')
              AND TRY_CAST(f[1] AS BIGINT) BETWEEN -9223372036854 AND 9223372036854) IS NOT TRUE THEN 'time'
        WHEN list_bool_or(list_transform([f[2], f[3], f[4], f[5], f[6], f[10]], lambda x: x <> '' AND (
                 regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(x AS FLOAT))) IS NOT TRUE)) THEN 'number'
        WHEN (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL) IS NOT TRUE
            THEN 'trades'
    END AS fault
    FROM split
)
SELECT symbol, timeframe, archive_month, line_no, fault, epoch_ms(v[1]::BIGINT) AS open_time,
       TRY_CAST(v[2] AS FLOAT) AS open, TRY_CAST(v[3] AS FLOAT) AS high, TRY_CAST(v[4] AS FLOAT) AS low,
       TRY_CAST(v[5] AS FLOAT) AS close, TRY_CAST(v[6] AS FLOAT) AS volume, v[9]::INTEGER AS number_of_trades,
       TRY_CAST(v[10] AS FLOAT) AS taker_buy_base
FROM (SELECT *, CASE WHEN fault IS NULL THEN f END AS v FROM judged)
