"""Distributed prefix sums over a whole DataFrame, without moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import lengths_to_offsets
from wickline.scratch import materialize


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: str, name: str
) -> DataFrame:
    """Add the column ``name``: the exclusive prefix sum of the integer column ``weight``, ordered by ``order_by``.

    Rows are range-partitioned evenly and summed within each partition. Only one total per partition is
    collected to the driver, which broadcasts each partition's offset. Range bounds are computed by sampling,
    so ``df`` is read twice and should be cheap to recompute.
    """
    partitioned = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    schema = partitioned.withColumn(name, F.lit(0).cast("long")).schema
    local_sums = materialize(
        partitioned.mapInArrow(partial(_partition_prefix_sum, weight, name), schema)
    )
    partition_totals = dict(
        sorted(local_sums.groupBy("_range").agg(F.sum(weight)).collect())
    )
    offsets = list(accumulate(partition_totals.values(), initial=0))[:-1]
    offset_table = pa.table(
        {
            "_range": pa.array(list(partition_totals), pa.int32()),
            "_offset": pa.array(offsets, pa.int64()),
        }
    )
    return (
        local_sums.join(
            F.broadcast(df.sparkSession.createDataFrame(offset_table)), "_range"
        )
        .withColumn(name, F.col(name) + F.col("_offset"))
        .drop("_range", "_offset")
    )


def _partition_prefix_sum(
    weight: str, name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    running_total = 0
    for batch in batches:
        prefix_sums = running_total + lengths_to_offsets(batch[weight].to_numpy())
        running_total = prefix_sums[-1]
        yield batch.append_column(name, pa.array(prefix_sums[:-1]))
