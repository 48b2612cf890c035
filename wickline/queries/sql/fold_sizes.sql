-- uses: majority_baseline_accuracy
SELECT symbol, timeframe, fold, 4 * n_test AS n_train, n_test, accuracy AS baseline_accuracy
FROM majority_baseline_accuracy
