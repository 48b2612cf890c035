-- uses: fold_sizes
SELECT symbol, timeframe, fold, n_train - 16 AS n_train, n_test FROM fold_sizes WHERE fold_sizes.n_train > 16
