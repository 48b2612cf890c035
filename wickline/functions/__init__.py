"""Row-wise column expressions composed from built-in Spark functions."""
