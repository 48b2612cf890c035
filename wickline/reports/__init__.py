"""Analyses of downloads, stored candles, indicators, labels, folds, markets and the live feed."""
