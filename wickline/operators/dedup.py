"""Deduplication and upsert helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row according to ``order_by``.

    Implemented as an aggregation, so any number of duplicates is combined map-side before the shuffle.
    """
    value_columns = df.drop(*keys).columns
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*").select(*df.columns)


def descending(name: str) -> Column:
    """Return a descending sort key on an integer column for :func:`keep_first`. Unlike negation, it cannot overflow."""
    return F.bitwise_not(name)


def overlay(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert by ``keys``: return all of ``updates`` plus the ``existing`` rows with no matching key."""
    return updates.unionByName(
        existing.join(updates, list(keys), "left_anti"), allowMissingColumns=True
    )
