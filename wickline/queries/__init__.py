"""Built-in queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that wrap a job run that job against a new folder under ``spark.checkpoint.dir`` and
return its output. The ``sql`` folder contains equivalent plain SQL queries for cross-checking.
"""
