"""``DataFrame -> DataFrame`` building blocks: ordered scans, indicators, labels, folds and joins."""
