"""Helpers for keying rows whose ids may be duplicated or null, and for joining per-row results back to the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.scratch import materialize


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that it resolves even if it contains special characters."""
    return "`" + name.replace("`", "``") + "`"


def nulls_last_key(value: Column) -> Column:
    """Build a struct sort key that orders by its ``value`` field, with nulls last."""
    return F.struct(value.isNull().alias("is_null"), value.alias("value"))


def with_row_key(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Wrap each row in a ``row`` struct and add a ``key`` that sorts by id and is shared only by identical rows."""
    content_hash = F.xxhash64(
        *(
            nulls_last_key(docs[quote_identifier(name)].cast("string"))
            for name in docs.columns
        )
    )
    key = F.struct(
        nulls_last_key(F.col(id_col)).alias("id"), content_hash.alias("content")
    )
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def join_rows_by_key(keyed_rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Join ``selections`` to the output of :func:`with_row_key` on ``key``, deduplicating it first to avoid fan-out."""
    return keyed_rows.dropDuplicates(["key"]).join(selections, "key")


def deduplicate_rows(
    docs: DataFrame,
    find_duplicates: Callable[..., DataFrame],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that a deduplication operator marks as ``kept``, with all their original columns."""
    keyed_rows = with_row_key(docs, id_col)
    results = find_duplicates(
        keyed_rows, id_col="key", text_col=f"row.{quote_identifier(text_col)}"
    )
    return join_rows_by_key(
        keyed_rows,
        materialize(results.filter("kept").select(F.col("doc_id").alias("key"))),
    ).select("row.*")


def hash_sample(df: DataFrame, size: int, n_rows: int, *columns: str) -> DataFrame:
    """Deterministically sample at most ``size`` of the ``n_rows`` rows, taking the lowest hashes of ``columns``."""
    row_hash = uniform_hash(*columns)
    return (
        df.filter(row_hash < 2 * (size + 8) / max(n_rows, 1))
        .orderBy(row_hash)
        .limit(size)
    )


def uniform_hash(*columns: str | Column) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)
