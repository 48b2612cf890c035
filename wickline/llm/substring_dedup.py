"""Substring deduplication: remove passages that occur in an earlier document, using fixed-block anchors.

Any ``window`` consecutive words contain a full block of half that length, regardless of block alignment. So:

1. Only non-overlapping blocks are indexed, and every block-length n-gram probes the index.
2. Each probe hit, and each block that was hit, is extended left and right into every window that contains it.
   Identical extensions are shuffled to the same bucket, which finds their earliest document. Hits are never
   compared pairwise, so the cost of a passage is linear, not quadratic, in the number of documents sharing it.
3. Extensions that match an earlier document are merged into maximal repeats.

Documents are serialized into compressed *bundles* of a few megabytes, and the records a bundle sends to a bucket
are packed into a single row. Each bundle looks up a passage only once, however often it contains it, which keeps
frequent passages from skewing the buckets. Anchors are matched by a short hash, whose collisions only add
extensions. Windows are compared by a 128-bit fingerprint.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    Ragged,
    run_start_per_position,
    lengths_to_offsets,
    chunk_batches,
    find_run_starts,
)
from wickline.llm.words import rolling_hashes, split_words, sanitize_text, hash_words
from wickline.scratch import materialize
from wickline.session import shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_TAG_SHIFT_BITS = np.uint64(32)
_MAX_DOC_ID = np.iinfo(np.int64).max
# Sentinels for a window's "follows" field: unresolved, or a known duplicate. Any other value is the start
# position of an identical window in the same bundle, whose result this window inherits.
_OPEN, _REPEATED = -1, -2
_MATCH_DTYPE = np.dtype([("follows", "<i4"), ("start", "<i4")])
_EXTENSION_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("finding", _MATCH_DTYPE)]
)
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, kept_text string"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove passages that also occur in an earlier document.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur in the original text of a
    document with a smaller id. ``repeats`` lists the maximal spans of removed words, from ``start``
    (inclusive) to ``end`` (exclusive), and ``kept_text`` joins the remaining words with single spaces.

    Null text is treated as empty. Ids are integers, and nulls sort last. Rows with the same id are not
    deduplicated against each other, and a passage repeated only within one document is kept. Empty input
    returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    serialized = texts.mapInArrow(_serialize_bundles, "n_bytes long, documents binary")
    bundles = materialize(
        serialized.withColumn("bundle", F.monotonically_increasing_id())
    )
    n_bytes = bundles.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0]
    matcher = _SubstringMatcher(
        window,
        n_buckets=max(
            shuffle_partitions(docs.sparkSession), n_bytes // _TEXT_BYTES_PER_BUCKET
        ),
    )

    anchors = bundles.mapInArrow(
        matcher.blocks_and_probes,
        "bucket long, bundle long, is_block boolean, tags binary",
    )
    hits = materialize(
        anchors.groupBy("bucket").applyInArrow(
            _find_probe_hits, "bundle long, anchors binary"
        )
    )
    extensions = (
        bundles.groupBy("bundle")
        .cogroup(hits.groupBy("bundle"))
        .applyInArrow(
            lambda bundle, bundle_hits: matcher.extend(bundle, bundle_hits),
            "bucket long, bundle long, windows binary",
        )
    )
    matches = materialize(
        extensions.groupBy("bucket").applyInArrow(
            _find_duplicate_windows, "bundle long, findings binary"
        )
    )
    return (
        bundles.groupBy("bundle")
        .cogroup(matches.groupBy("bundle"))
        .applyInArrow(
            lambda bundle, bundle_matches: matcher.remove(bundle, bundle_matches),
            _RESULT_SCHEMA,
        )
    )


def _serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in chunk_batches(batches, "text"):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch(
            {"n_bytes": [chunk.nbytes], "documents": [sink.getvalue().to_pybytes()]}
        )


class _DocumentBundle:
    """A deserialized bundle of documents, with word positions numbered consecutively across documents."""

    def __init__(self, serialized: pa.Scalar) -> None:
        documents = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
        self.ids = documents["doc_id"]
        self.words, self.offsets = split_words(documents["text"])
        self.owners = np.repeat(np.arange(len(self.ids)), np.diff(self.offsets))

    def starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-word n-gram that lies within a single document."""
        end_doc_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_doc_indices)] == end_doc_indices)

    def within(self, positions: np.ndarray, before: int, after: int) -> np.ndarray:
        """Return a mask of the words in ``[p - before, p + after]`` for any ``p`` in ``positions``."""
        size = len(self.words) + 1
        start_counts = np.bincount(np.maximum(positions - before, 0), minlength=size)
        end_counts = np.bincount(positions + after + 1, minlength=size)
        return np.cumsum(start_counts - end_counts)[:-1] > 0


@dataclass(frozen=True)
class _SubstringMatcher:
    """The per-bundle stages of substring deduplication."""

    window: int
    n_buckets: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def blocks_and_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each bundle's distinct blocks once and its distinct probes at most twice.

        Every block matches its own probe, so it takes a second probe to detect a repeat.
        """
        for batch in batches:
            for bundle_id, serialized in zip(
                batch["bundle"], batch["documents"], strict=True
            ):
                bundle = _DocumentBundle(serialized)
                starts, anchors = self._anchors(bundle, hash_words(bundle.words)[0])
                is_aligned = (
                    starts - bundle.offsets[bundle.owners[starts]]
                ) % self.block == 0
                for is_block, keys in (
                    (True, _limit_per_key(1, anchors[is_aligned])),
                    (False, _limit_per_key(2, anchors)),
                ):
                    buckets, tags = _pack_by_destination(
                        keys >> _TAG_SHIFT_BITS, keys.astype(np.uint32)
                    )
                    source_columns = {
                        "bundle": pa.repeat(bundle_id, len(tags)),
                        "is_block": pa.repeat(is_block, len(tags)),
                    }
                    yield pa.record_batch(
                        {"bucket": buckets, **source_columns, "tags": tags}
                    )

    def extend(self, bundle_table: pa.Table, hits: pa.Table) -> pa.Table:
        """Return every window in the bundle that contains a matched anchor, packed by destination bucket."""
        bundle = _DocumentBundle(bundle_table["documents"][0])
        hashes = hash_words(bundle.words)
        positions, anchors = self._anchors(bundle, hashes[0])
        is_hit = pc.is_in(
            anchors, pa.array(Ragged.from_binary(hits["anchors"], np.uint64).values)
        )
        contains_hit = bundle.within(
            positions[is_hit.to_numpy(zero_copy_only=False)],
            self.window - self.block,
            0,
        )
        starts = bundle.starts(self.window)
        starts = starts[contains_hit[starts]]

        windows = np.zeros(len(starts), _EXTENSION_DTYPE)
        windows["high"], windows["low"] = (
            rolling_hashes(word_hashes, self.window)[starts] for word_hashes in hashes
        )
        windows["doc_id"] = bundle.ids.fill_null(_MAX_DOC_ID).to_numpy()[
            bundle.owners[starts]
        ]
        first_indices = _find_first_occurrences(windows)
        doc_ids = windows["doc_id"]
        match_records = windows["finding"]
        is_first = starts[first_indices] == starts
        match_records["start"] = starts
        match_records["follows"] = np.select(
            [is_first, doc_ids > doc_ids[first_indices]],
            [_OPEN, _REPEATED],
            starts[first_indices],
        )
        # Only a window's first occurrence must be partitioned by hash, so spread the rest evenly to avoid skew.
        bucket_ids = np.where(
            is_first, windows["high"], starts.astype(np.uint64)
        ) % np.uint64(self.n_buckets)
        buckets, payloads = _pack_by_destination(bucket_ids, windows)
        return pa.table(
            {
                "bucket": buckets,
                "bundle": pa.repeat(bundle_table["bundle"][0], len(buckets)),
                "windows": payloads,
            }
        )

    def remove(self, bundle_table: pa.Table, matches: pa.Table) -> pa.Table:
        """Merge the matched windows into maximal repeats and remove them from the text."""
        bundle = _DocumentBundle(bundle_table["documents"][0])
        match_records = Ragged.from_binary(matches["findings"], _MATCH_DTYPE).values
        starts = match_records["start"]
        is_duplicate = match_records["follows"] == _REPEATED
        is_duplicate |= np.isin(match_records["follows"], starts[is_duplicate])
        is_removed = bundle.within(starts[is_duplicate], 0, self.window - 1)
        kept_offsets = lengths_to_offsets(~is_removed)[bundle.offsets]
        kept_words = pa.LargeListArray.from_arrays(
            kept_offsets, bundle.words.filter(~is_removed)
        )

        run_bounds = np.append(
            find_run_starts(is_removed, bundle.owners), len(is_removed)
        )
        is_removed_run = is_removed[run_bounds[:-1]]
        span_starts = run_bounds[:-1][is_removed_run]
        span_ends = run_bounds[1:][is_removed_run]
        doc_starts = bundle.offsets[bundle.owners[span_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": bundle.ids,
                "n_words": np.diff(bundle.offsets),
                "n_removed": np.diff(bundle.offsets - kept_offsets),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(span_starts, bundle.offsets).astype(np.int32), spans
                ),
                "kept_text": pc.binary_join(kept_words, " "),
            }
        )

    def _anchors(
        self, bundle: _DocumentBundle, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and key of every block-length n-gram. A key is a bucket id followed by a 32-bit tag."""
        starts = bundle.starts(self.block)
        return starts, rolling_hashes(hashes, self.block)[starts] % (
            np.uint64(self.n_buckets) << _TAG_SHIFT_BITS
        )


def _find_probe_hits(bucket: pa.Table) -> pa.Table:
    """Return, per bundle, the probes that match an indexed block that is also probed from another position."""
    block_tags = Ragged.from_binary(
        bucket.filter(bucket["is_block"])["tags"], np.uint32
    ).values
    probe_rows = bucket.filter(pc.invert(bucket["is_block"]))
    probes = Ragged.from_binary(probe_rows["tags"], np.uint32)
    block_indices = (
        pc.index_in(probes.values, pa.array(block_tags)).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(block_indices >= 0)
    hits = matched[np.bincount(block_indices[matched])[block_indices[matched]] > 1]
    keys = probes.values[hits] + (
        np.uint64(bucket["bucket"][0].as_py()) << _TAG_SHIFT_BITS
    )
    return pa.table(
        _pack_by_destination(
            probe_rows["bundle"].to_numpy()[probes.owners()[hits]], keys
        ),
        ["bundle", "anchors"],
    )


def _find_duplicate_windows(bucket: pa.Table) -> pa.Table:
    """Return, per bundle, the windows that occur in an earlier document or inherit another window's result."""
    windows = Ragged.from_binary(bucket["windows"], _EXTENSION_DTYPE)
    match_records = windows.values["finding"].copy()
    doc_ids = windows.values["doc_id"]
    match_records["follows"][
        doc_ids > doc_ids[_find_first_occurrences(windows.values)]
    ] = _REPEATED
    has_match = match_records["follows"] != _OPEN
    bundle_ids = bucket["bundle"].to_numpy()[windows.owners()[has_match]]
    return pa.table(
        _pack_by_destination(bundle_ids, match_records[has_match]),
        ["bundle", "findings"],
    )


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    """Return the index of each window's first occurrence in the earliest document, which may be its own index."""
    order = np.lexsort((windows["doc_id"], windows["low"], windows["high"]))
    first_indices = np.empty_like(order)
    first_indices[order] = order[
        run_start_per_position(windows["high"][order], windows["low"][order])
    ]
    return first_indices


def _limit_per_key(limit: int, keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return np.concatenate([keys[:limit], keys[limit:][keys[limit:] != keys[:-limit]]])


def _pack_by_destination(
    destinations: np.ndarray, records: np.ndarray
) -> list[pa.Array]:
    """Group records by destination, returning the distinct destinations and one binary payload for each."""
    order = np.argsort(destinations, kind="stable")
    starts = find_run_starts(destinations[order])
    payloads = Ragged(records[order], np.append(starts, len(order)))
    return [
        pa.array(destinations[order[starts]].astype(np.int64)),
        payloads.to_binary(),
    ]
