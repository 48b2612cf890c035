-- uses: label_candles with candles from archived_candles as labelled
SELECT * FROM labelled
