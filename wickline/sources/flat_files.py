"""Read a flat directory with one Parquet file per series, as written by single-node tools.

The series key is stored only in the file name, with both parts percent-encoded. Candles are in
``{symbol}_{timeframe}_raw.parquet``; ``..._processed.parquet`` adds indicators and, optionally, labels. The
open time is a nanosecond column named ``timestamp``.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import FloatType, StructType

from wickline.functions.times import floor_div, from_micros
from wickline.schema import CANDLE_KEY, CANDLE_VALUE_COLUMNS
from wickline.session import configured
from wickline.sources.download import resolve_file_system
from wickline.sources.location import Location, require_path_exists

# Spark has no nanosecond timestamp type, so the column is read as its underlying integer.
_CANDLE_FIELDS = (
    "timestamp bigint, open float, high float, low float, close float, volume float, "
    "number_of_trades int, taker_buy_base float"
)


def read_flat_files(
    spark: SparkSession, folder: str, symbols: Iterable[str] | None = None
) -> DataFrame:
    """Read every ``*.parquet`` file, optionally filtering by symbol, and add a ``source_file`` column.

    Extra columns from processed files follow the candle columns, with floats cast to double.
    """
    require_path_exists(spark, folder, "folder of candle files")
    location = Location(spark, folder)
    # Spark's readers skip names starting with "_" or ".", such as the file for an empty symbol.
    hidden_files = location.names("[_.]*.parquet")
    extra_fields = _infer_extra_fields(location, hidden_files)
    schema = StructType([*StructType.fromDDL(_CANDLE_FIELDS), *extra_fields])
    raw_df = (
        spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)
    )
    # Spark reports the file name as part of a URI, which adds a second layer of percent-encoding.
    df = raw_df.withColumn("source_file", _percent_decode(F.col("_metadata.file_name")))
    if hidden_files:
        names = spark.createDataFrame([(name,) for name in hidden_files], "name string")
        df = df.union(
            names.mapInArrow(
                partial(_read_file_batches, location.path, to_arrow_schema(schema)),
                df.schema,
            )
        )

    stem = F.regexp_replace("source_file", r"(_raw|_processed)?\.parquet\z", "")
    float_columns = (
        field.name for field in extra_fields if field.dataType == FloatType()
    )
    keyed_df = df.withColumns(
        {name: F.col(f"`{name}`").cast("double") for name in float_columns}
    ).select(
        _percent_decode(F.regexp_replace(stem, r"_[^_]*\z", "")).alias("symbol"),
        _percent_decode(F.substring_index(stem, "_", -1)).alias("timeframe"),
        from_micros(floor_div(F.col("timestamp"), 1_000)).alias("open_time"),
        "*",
    )
    return (
        keyed_df
        if symbols is None
        else keyed_df.where(F.col("symbol").isin(list(symbols)))
    ).drop("timestamp")


def _infer_extra_fields(folder: Location, hidden_files: Iterable[str]) -> StructType:
    """Return the merged schema of all processed files, excluding the candle columns."""
    fields = []
    if folder.names("[!_.]*_processed.parquet"):
        with configured(folder.spark, {"spark.sql.legacy.parquet.nanosAsLong": True}):
            reader = folder.spark.read.options(
                pathGlobFilter="*_processed.parquet", mergeSchema=True
            )
            fields += reader.parquet(folder.path).schema
    for name in hidden_files:
        if name.endswith("_processed.parquet"):
            file_system, path = resolve_file_system(f"{folder.path}/{name}")
            fields += from_arrow_schema(pq.read_schema(path, filesystem=file_system))
    base_columns = {"timestamp", "source_file", *CANDLE_KEY, *CANDLE_VALUE_COLUMNS}
    return StructType(
        list(
            {
                field.name: field for field in fields if field.name not in base_columns
            }.values()
        )
    )


def _read_file_batches(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name in (name for batch in batches for name in batch["name"]):
        file_system, path = resolve_file_system(f"{folder}/{name}")
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for rows in file.iter_batches():
                arrays, nulls = dict(
                    zip(rows.schema.names, rows.columns, strict=True)
                ), pa.nulls(len(rows))
                aligned = pa.record_batch(
                    {column: arrays.get(column, nulls) for column in schema.names}
                ).cast(schema)
                yield aligned.append_column("source_file", pa.repeat(name, len(rows)))


def _percent_decode(text: Column) -> Column:
    """Percent-decode text, treating ``+`` as a literal rather than a space. Malformed input is returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
