"""Feature standardisation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardize_columns(df: DataFrame, col_names: Sequence[str]) -> list[Column]:
    """Return each column's z-score, using its mean and population standard deviation in ``df``; 0 if it is constant."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in col_names)
    ).first()
    return [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(col_names, stats, strict=True)
    ]
