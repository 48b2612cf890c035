"""Shared Parquet write options."""

from pyspark.sql import DataFrame, DataFrameWriter

_CODEC_KEY = "spark.sql.parquet.compression.codec"


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that defaults to zstd compression and is safe for rows containing entire archives.

    Parquet normally checks its buffer size only every 100 rows or more, which for such rows could be gigabytes.
    """
    # Snappy, Spark's default, compresses floating-point columns poorly. A codec set on the session takes precedence.
    writer = rows.write.option(
        "compression", rows.sparkSession.conf.get(_CODEC_KEY, None) or "zstd"
    )
    if all(data_type != "binary" for _, data_type in rows.dtypes):
        return writer
    return writer.option("parquet.page.size.row.check.min", 1).option(
        "parquet.page.size.row.check.max", 1
    )
