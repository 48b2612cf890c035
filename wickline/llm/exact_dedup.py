"""Exact deduplication in three aggregation stages, so that heavily duplicated texts do not cause skew.

1. Each task deduplicates its own input before the shuffle.
2. The results are merged by digest and salt, which spreads a frequent text over ``salts`` tasks instead of one.
3. The per-salt results, at most ``salts`` per text, are merged.

The digest is only a partition key. Every stage groups by full content, so hash collisions never merge different texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.batches import lengths_to_offsets, chunk_batches, releasing
from wickline.llm.rows import nulls_last_key
from wickline.llm.words import WHITESPACE_BYTES
from wickline.scratch import materialize

_SALTED_GROUP_KEYS = ["digest", "salt", "variant"]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex."""
    return F.sha2(content, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 256,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per input row.

    Texts are duplicates if they are identical after removing ASCII whitespace. Null text is treated as empty,
    so it matches all blank texts. Each group keeps the text with the most code points, breaking ties by
    smallest id with nulls last. Exactly one row per group is ``kept``, even if that row is repeated. Ids may
    be of any orderable type. Empty input returns no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sort_key = F.struct(
        (-F.length(text)).alias("shortness"), nulls_last_key(F.col(id_col)).alias("id")
    )
    keyed = docs.select(text.cast("binary").alias("content"), sort_key.alias("claim"))
    combined = keyed.mapInArrow(
        _deduplicate_locally,
        keyed.select("content", F.array("claim").alias("claims")).schema,
    )
    # Salt by partition id, so a retried task sends each row to the same partition regardless of read order.
    salted = combined.withColumns(
        {"digest": digest(F.col("content")), "salt": F.spark_partition_id() % salts}
    )
    ranked = materialize(_deduplicate_within_salts(salted))

    members = ranked.drop("content", "best", "size").join(
        _merge_salted_groups(ranked.filter("leads")), _SALTED_GROUP_KEYS
    )
    keep_index = F.when(
        F.col("leads") & F.col("wins"), F.array_position("claims", F.col("best")) - 1
    ).otherwise(-1)
    return (
        members.withColumn("keeper", keep_index)
        .select(
            "digest",
            "best",
            "size",
            "keeper",
            F.posexplode("claims").alias("place", "claim"),
        )
        .select(
            F.col("claim.id.value").alias("doc_id"),
            F.col("best.id.value").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("place") == F.col("keeper")).alias("kept"),
            "digest",
        )
    )


@releasing
def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct content in each chunk, collecting the sort keys of its rows into ``claims``."""
    for chunk in chunk_batches(batches, "content"):
        stripped = [
            text.translate(None, WHITESPACE_BYTES)
            for text in chunk["content"].to_numpy(zero_copy_only=False)
        ]
        dict_array = pa.array(stripped, pa.binary()).dictionary_encode()
        group_ids = dict_array.indices.to_numpy()
        offsets = pa.array(lengths_to_offsets(np.bincount(group_ids)), pa.int32())
        sort_keys = pa.ListArray.from_arrays(
            offsets, chunk["claim"].take(np.argsort(group_ids, kind="stable"))
        )
        yield pa.record_batch({"content": dict_array.dictionary, "claims": sort_keys})


def _deduplicate_within_salts(df: DataFrame) -> DataFrame:
    """Flag one representative row per content and salt as ``leads``, and set the other rows' content to null.

    ``variant`` distinguishes different contents that share a digest and salt.
    """
    by_digest = Window.partitionBy("digest", "salt").orderBy("content")
    same_content = by_digest.rangeBetween(Window.currentRow, Window.currentRow)
    is_representative = F.row_number().over(
        by_digest.orderBy("content", "claim")
    ) == F.rank().over(by_digest)
    return (
        df.withColumn("claim", F.array_min("claims"))
        .select(
            *df.columns,
            is_representative.alias("leads"),
            F.dense_rank().over(by_digest).alias("variant"),
            F.min("claim").over(same_content).alias("best"),
            F.sum(F.size("claims")).over(same_content).alias("size"),
        )
        .withColumn("content", F.when(F.col("leads"), F.col("content")))
    )


def _merge_salted_groups(representatives: DataFrame) -> DataFrame:
    """Compute each group's minimum sort key and size across salts, flagging its top representative as ``wins``."""
    by_sort_key = Window.partitionBy("digest", "content").orderBy("best", "salt")
    whole_group = by_sort_key.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return representatives.repartition("digest").select(
        *_SALTED_GROUP_KEYS,
        F.min("best").over(whole_group).alias("best"),
        F.sum("size").over(whole_group).alias("size"),
        (F.row_number().over(by_sort_key) == 1).alias("wins"),
    )
