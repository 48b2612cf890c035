"""Three-class classifiers for the barrier label: per-series and pooled boosted trees, plus two simpler baselines."""
