"""As-of join: match each left row to the latest right row at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.times import to_micros
from wickline.operators.blocks import BLOCK_COLUMN
from wickline.operators.running import RunningMax
from wickline.operators.series import SeriesOrdering, ScanStep
from wickline.scratch import checkpoint


def as_of_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add to each left row the value columns of the latest right row at or before its time, or nulls if there is none.

    Timestamps must be unique per key on each side. The two sides are unioned and the latest right row is
    forward-filled, so no left row is ever compared with more than one right row.
    """
    left_df = left_df.drop(BLOCK_COLUMN)
    right_df = right_df.drop(BLOCK_COLUMN)
    # Right rows get even ticks and left rows odd ones, so the right row sorts first when timestamps are equal.
    tick = to_micros(F.col(time_col)) * 2
    right_struct = F.struct(
        F.col(time_col),
        F.struct(*right_df.drop(*keys, time_col).columns).alias("values"),
    )
    unioned_df = left_df.withColumn("tick", tick + 1).unionByName(
        right_df.select(*keys, tick.alias("tick"), right_struct.alias("fact")),
        allowMissingColumns=True,
    )
    forward_fill = ScanStep(running={"latest": RunningMax(F.col("fact"))})
    filled_df = SeriesOrdering(tuple(keys), "tick").scan(
        checkpoint(unioned_df), forward_fill
    )
    return filled_df.filter(F.col("fact").isNull()).select(
        *left_df.columns, "latest.values.*"
    )
