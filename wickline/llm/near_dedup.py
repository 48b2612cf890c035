"""Near-duplicate clustering with Order MinHash LSH buckets, verified by banded alignment.

Identical texts are collapsed into one node. Texts that share a bucket are candidates, but a bucket is never
expanded into all its pairs. Instead, a few *pivots* are aligned with the members outside their own cluster and
then removed from the bucket, which is resolved once all remaining members are in one cluster. A group of
near-duplicates of any size thus costs about one alignment per member, and every pair in a bucket is resolved.

A shared passage can fill a bucket with dissimilar texts, where pivots make little progress. Texts that are
still in a large bucket after the first pivot are therefore re-bucketed by their rarest shingles. This loses no
matches, because two similar texts must share one of those shingles (prefix filtering, Chaudhuri et al., 2006).
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.batches import Ragged, lengths_to_offsets, chunk_batches, releasing
from wickline.llm.order_minhash import OrderMinHash, hash_with_occurrence_index
from wickline.llm.rows import nulls_last_key
from wickline.llm.words import sanitize_text
from wickline.operators.components import connected_components
from wickline.operators.joins import LookupTable
from wickline.scratch import materialize

# Buckets with more texts than this are re-bucketed by their rarest shingles.
_LARGE_BUCKET_THRESHOLD = 16
# The largest per-group limit that Spark applies before the shuffle rather than after it (window group limit).
_MAX_PIVOTS = 1000


def near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents and select one representative per cluster.

    Returns one row per input row: ``doc_id``, ``class_id``, ``class_size`` and ``kept``. A cluster is a
    connected component of the text similarity graph; see :class:`OrderMinHash`. Its ``class_id`` is its
    smallest ``doc_id``, nulls last, and exactly one row with that id is marked ``kept``. Null texts are treated
    as empty. Texts shorter than a shingle match only texts with the same words, so all blank texts form one
    cluster. Ids may be of any orderable type and need not be unique. Empty input produces an empty result.
    """
    text_hash = F.unhex(F.left(F.sha2("text", 256), F.lit(32))).alias("node")
    texts = docs.select(
        nulls_last_key(F.col(id_col)).alias("id"), sanitize_text(text_col).alias("text")
    ).select("*", text_hash)
    schema = texts.select(
        "id", "node", F.lit(None).cast("array<long>").alias("buckets")
    ).schema
    sketches = materialize(
        texts.mapInArrow(partial(_compute_lsh_buckets, method), schema).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    members = _find_candidate_buckets(sketches)
    candidates = LookupTable(members.select("node").distinct(), ["node"]).join(
        texts, "left_semi", spread_by="id"
    )
    clusters = _cluster_near_duplicates(
        members, materialize(candidates.drop("id").dropDuplicates(["node"])), method
    )

    clustered = _with_cluster_id(
        sketches.select("node", "serial", F.struct("id", "serial").alias("claim")),
        clusters,
        "serial",
    )
    cluster_stats = clustered.groupBy("class").agg(
        F.min("claim").alias("best"), F.count("*").alias("class_size")
    )
    return (
        LookupTable(cluster_stats.filter(F.col("class_size") > 1), ["class"])
        .join(clustered, "left", spread_by="serial")
        .withColumn("best", F.coalesce("best", "claim"))
        .select(
            F.col("claim.id.value").alias("doc_id"),
            F.col("best.id.value").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (F.col("serial") == F.col("best.serial")).alias("kept"),
        )
    )


@releasing
def _compute_lsh_buckets(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        yield chunk.select(["id", "node"]).append_column(
            "buckets", method.buckets(chunk["text"]).to_lists()
        )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return a row for each ``node`` (distinct text) in each ``bucket`` that has more than one member.

    ``company`` is the total size of all such buckets that contain the node.
    """
    members = sketches.dropDuplicates(["node"]).select(
        "node", F.explode("buckets").alias("bucket")
    )
    collisions = LookupTable(
        members.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    ).join(members, spread_by="node")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return materialize(
        collisions.select("bucket", "node", total_bucket_size.alias("company"))
    )


def _cluster_near_duplicates(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> LookupTable:
    """Return a lookup table with the cluster ``root`` of every ``node`` that is connected to a smaller node."""
    # The text with the most bucket collisions is the most central in its group, so it matches the most members.
    most_central = F.max(F.struct("company", "node"))["node"]
    initial_pivots = LookupTable(
        members.groupBy("bucket").agg(most_central.alias("pivot")), ["bucket"]
    )
    non_pivots = materialize(
        initial_pivots.join(members, spread_by="node").filter("node != pivot")
    )
    clusters = _build_component_lookup(_filter_similar_pairs(non_pivots, texts, method))

    members = _find_unresolved_buckets(non_pivots, clusters)
    large_buckets = members.filter(F.col("n_members") > _LARGE_BUCKET_THRESHOLD)
    if not large_buckets.isEmpty():
        rebucketed = _bucket_by_rare_shingles(
            texts.join(large_buckets.select("node").distinct(), "node"), method
        )
        small_buckets = members.filter(
            F.col("n_members") <= _LARGE_BUCKET_THRESHOLD
        ).select(*rebucketed.columns)
        members = _find_unresolved_buckets(small_buckets.union(rebucketed), clusters)

    for n_pivots in chain([_LARGE_BUCKET_THRESHOLD], repeat(_MAX_PIVOTS)):
        if members.isEmpty():
            return clusters
        pivot_rank = F.row_number().over(Window.partitionBy("bucket").orderBy("node"))
        pivots = (
            members.filter("class != largest")
            .withColumn("turn", pivot_rank)
            .filter(F.col("turn") <= n_pivots)
        )
        pivot_list = F.collect_list(
            F.struct(F.col("node").alias("pivot"), F.col("class").alias("pivot_class"))
        )
        pivots_by_bucket = LookupTable(
            pivots.groupBy("bucket").agg(pivot_list.alias("pivots")), ["bucket"]
        )
        members_with_pivots = pivots_by_bucket.join(members, spread_by="node")
        pairs = members_with_pivots.select("node", "class", F.inline("pivots")).filter(
            "class != pivot_class"
        )
        edges = _filter_similar_pairs(pairs, texts, method)
        if not edges.isEmpty():
            clusters = _build_component_lookup(edges.union(clusters.table))
        pending = members_with_pivots.filter(
            (F.col("n_outside") > n_pivots)
            & ~F.array_contains("pivots.pivot", F.col("node"))
        )
        members = (
            pending
            if pending.isEmpty()
            else _find_unresolved_buckets(pending, clusters)
        )


def _build_component_lookup(edges: DataFrame) -> LookupTable:
    return LookupTable(connected_components(edges), ["node"], stored=True)


def _with_cluster_id(
    df: DataFrame, clusters: LookupTable, spread_by: str | None
) -> DataFrame:
    return (
        clusters.join(df, "left", spread_by)
        .withColumn("class", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_unresolved_buckets(members: DataFrame, clusters: LookupTable) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with their cluster id in ``class``.

    ``n_members`` is the bucket size, and ``n_outside`` counts the members outside its ``largest`` cluster.
    """
    members = _with_cluster_id(
        members.select("bucket", "node"), clusters, spread_by=None
    )
    largest_cluster = F.max(F.struct("count", "class"))["class"].alias("largest")
    n_outside = (F.sum("count") - F.max("count")).alias("n_outside")
    cluster_counts = members.groupBy("bucket", "class").count()
    bucket_stats = cluster_counts.groupBy("bucket").agg(
        largest_cluster, n_outside, F.sum("count").alias("n_members")
    )
    return materialize(
        LookupTable(bucket_stats.filter("n_outside > 0"), ["bucket"]).join(
            members, spread_by="node"
        )
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the distinct (``node``, ``pivot``) pairs whose texts meet the similarity threshold."""
    ordered_pairs = pairs.select(
        F.least("pivot", "node").alias("pivot"),
        F.greatest("pivot", "node").alias("node"),
    )
    pivot_texts = texts.withColumnsRenamed({"node": "pivot", "text": "other_text"})
    # Both joins rely on adaptive query execution to split the skewed partition of a pivot with many pairs.
    text_pairs = (
        materialize(ordered_pairs.distinct())
        .join(texts, "node")
        .join(pivot_texts, "pivot")
    )
    return materialize(
        text_pairs.mapInArrow(
            partial(_verify_pairs, method), "node binary, pivot binary"
        )
    )


@releasing
def _verify_pairs(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(chunk_batches(batches, "text"), "other_text"):
        is_similar = map(
            method.are_similar,
            method.shingles(chunk["text"]),
            method.shingles(chunk["other_text"]),
        )
        yield chunk.select(["node", "pivot"]).filter(np.fromiter(is_similar, bool))


def _bucket_by_rare_shingles(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Assign each ``node`` a ``bucket`` for each of its ``allowed_edits + 1`` rarest shingles (prefix filtering)."""
    shingle_lists = texts.mapInArrow(
        partial(_explode_shingles, method),
        "node binary, n_common long, shingles array<long>",
    )
    shingles = materialize(shingle_lists).select(
        "node", "n_common", F.explode("shingles").alias("bucket")
    )
    # Shingles unique to one text can be dropped: they rank after all shared ones and produce no candidates.
    shared = LookupTable(
        shingles.groupBy("bucket").count().filter("count > 1"), ["bucket"]
    ).join(shingles, spread_by="node")
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    )
    return materialize(
        shared.withColumn("place", frequency_rank)
        .filter("place > n_common")
        .select("bucket", "node")
    )


@releasing
def _explode_shingles(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        shingles = [
            hash_with_occurrence_index(sequence)
            for sequence in method.shingles(chunk["text"])
        ]
        lengths = [len(sequence) for sequence in shingles]
        n_common = [length - method.allowed_edits(length) - 1 for length in lengths]
        shingle_lists = Ragged(
            np.concatenate(shingles).view(np.int64), lengths_to_offsets(lengths)
        ).to_lists()
        yield pa.record_batch(
            {"node": chunk["node"], "n_common": n_common, "shingles": shingle_lists}
        )
