-- uses: fold_sizes with candles from archived_candles as sizes
SELECT * FROM sizes
