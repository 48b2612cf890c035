-- uses: ingest_csv_months
SELECT * FROM ingest_csv_months ANTI JOIN candles USING (symbol, timeframe, open_time)
