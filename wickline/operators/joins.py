"""Joins between a large, possibly skewed table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from wickline.scratch import checkpoint
from wickline.session import shuffle_partitions

BROADCAST_BYTES_KEY = "spark.wickline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_MIN_ROWS_PER_SALT = 256


class LookupTable:
    """A table with one row per join key, whose size determines the join strategy.

    The table is checkpointed, unless ``stored`` indicates it is read directly from storage, and its row count
    and byte size are measured. If it fits within ``spark.wickline.broadcastBytes`` it is broadcast, so the
    large side is not shuffled. Otherwise both sides are shuffled, and only hot keys (those with more rows
    than an average shuffle partition) are salted.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], stored: bool = False
    ) -> None:
        self.table = table if stored else checkpoint(table)
        self.keys = list(keys)
        row_bytes = _estimate_size_bytes(
            F.struct(*self.table.columns), self.table.schema
        )
        self.size, n_bytes = self.table.agg(
            F.count("*"), F.zeroifnull(F.sum(row_bytes))
        ).first()
        broadcast_threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
            )
        )
        self._fits_broadcast = n_bytes <= broadcast_threshold

    def join(
        self, df: DataFrame, how: str = "inner", spread_by: str | None = "open_time"
    ) -> DataFrame:
        """Join ``df`` (the left side) with the lookup table.

        ``spread_by`` is the column hashed to derive the salt, and must vary within a hot key. Pass ``None``
        to skip salting when no key can be skewed.
        """
        if self._fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        hot_keys = None if spread_by is None or df.isStreaming else self._hot_keys(df)
        if hot_keys is None or hot_keys.isEmpty():
            return df.join(self.table, self.keys, how)

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            return (
                side.join(F.broadcast(hot_keys), self.keys, "left")
                .withColumn("_salt", salt)
                .drop("_salts")
            )

        n_salts = F.coalesce("_salts", F.lit(1))
        replicated = add_salt(self.table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        return (
            add_salt(df, F.pmod(F.hash(spread_by), n_salts))
            .join(replicated, [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys with more rows than an average shuffle partition, and the number of salts for each.

        There are always fewer such keys than shuffle partitions.
        """
        counts = checkpoint(df.groupBy(*self.keys).agg(F.count("*").alias("_rows")))
        total_rows = counts.agg(F.zeroifnull(F.sum("_rows"))).first()[0]
        rows_per_salt = max(
            _MIN_ROWS_PER_SALT, total_rows / shuffle_partitions(df.sparkSession)
        )
        n_salts = F.ceil(F.col("_rows") / rows_per_salt).cast("int")
        return counts.filter(F.col("_rows") > rows_per_salt).select(
            *self.keys, n_salts.alias("_salts")
        )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size as eight bytes per value, plus the contents of variable-length values."""
    fixed_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return fixed_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            fixed_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, fixed_bytes)
    return fixed_bytes
