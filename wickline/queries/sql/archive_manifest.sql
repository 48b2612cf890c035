SELECT DISTINCT symbol, timeframe, month::DATE AS archive_month,
       'https://archive.example/klines/' || symbol || '/' || timeframe || '/'
           || symbol || '-' || timeframe || '-' || strftime(month, '%Y-%m') || '.zip' AS url
FROM (SELECT *, unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS month FROM watchlist)
