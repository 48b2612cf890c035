"""Batch and streaming readers for the input tables, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from wickline.schema import INPUT_SCHEMAS
from wickline.sources.location import require_path_exists


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory using the schema of the named input table."""
    require_path_exists(spark, path, f"{name} table")
    return (
        spark.read.schema(INPUT_SCHEMAS[name])
        .parquet(path)
        .select(*_input_columns(name))
    )


def load_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_input(spark, input_path(data_dir, name), name)


def stream_input(
    spark: SparkSession, path: str, name: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only Parquet log as a stream. Files are processed in arrival order."""
    require_path_exists(spark, path, f"{name} table")
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", "true"
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def _input_columns(name: str) -> list[str]:
    return [field.split()[0] for field in INPUT_SCHEMAS[name].split(",")]
