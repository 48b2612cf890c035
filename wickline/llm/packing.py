"""Packing of tokenised documents into fixed-length training sequences, without data loss or unnecessary splits.

A document is split only if it exceeds the sequence length. The segments are hash-partitioned into shards of
bounded size, which also shuffles the corpus, and each shard is packed into one matrix using best-fit decreasing.
With thousands of segments per shard, this needs no more padding than packing the whole corpus at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import Ragged, split_sequences, chunk_batches, find_run_starts
from wickline.llm.best_fit import best_fit_decreasing
from wickline.llm.byte_bpe import ByteBpe, load_byte_bpe
from wickline.llm.vocabularies import token_id_dtype
from wickline.llm.words import sanitize_text
from wickline.session import shuffle_partitions

_SEQUENCE_SCHEMA = (
    "shard int, row_no long, n_tokens int, id_bytes int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``end_id``, if set, is appended to every document. ``shard_bytes`` is the average amount of text per shard.
    """

    sequence_length: int = 2048
    pad_id: int = 0
    end_id: int | None = None
    shard_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or self.shard_bytes < 1:
            raise ValueError("Sequences and shards need room for at least one token.")


def pack_documents(
    docs: DataFrame,
    tokenizer: str | Path,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise and pack documents, returning one row per packed sequence.

    The rows of a ``shard``, ordered by ``row_no``, form one matrix. ``input_ids`` and ``position_ids`` hold
    ``sequence_length`` little-endian unsigned integers of ``id_bytes`` bytes each. Entries after the first
    ``n_tokens`` are padding, with ``pad_id`` and position 0. Segment ``i`` spans ``cu_seqlens[i]`` to
    ``cu_seqlens[i + 1]``, restarts its positions at 0, and holds the tokens of document ``doc_ids[i]``
    starting at token ``doc_offsets[i]``, so every document can be reconstructed.

    A null or empty text produces only ``end_id``, or no segment if that is unset. Ids must be integers and may
    be null or duplicated; every row is packed. Empty input produces an empty result.
    """
    vocabulary = load_byte_bpe(tokenizer)
    dtype = token_id_dtype(
        max(
            vocabulary.greatest_id,
            packing.pad_id,
            packing.end_id or 0,
            packing.sequence_length,
        )
    )
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    n_shards = (
        texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[0]
        // packing.shard_bytes
        + 1
    )
    # Salt the hash with the partition id so that identical rows do not skew a single shard.
    shard = F.pmod(
        F.hash("doc_id", "offset", "ids", F.spark_partition_id()), F.lit(n_shards)
    )
    return (
        texts.mapInArrow(
            partial(_pieces, vocabulary, packing, dtype),
            "doc_id long, offset long, ids binary",
        )
        .withColumn("shard", shard)
        .repartitionById(shuffle_partitions(docs.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(lambda rows: _pack_shard(packing, dtype, rows), _SEQUENCE_SCHEMA)
    )


def write_packed(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory and read them back. No shard is split across files."""
    sequences.write.option("compression", "zstd").option(
        "parquet.block.size", 32 * 2**20
    ).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrices(sequences: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more packed rows into ``input_ids`` and ``position_ids`` matrices for a data loader."""
    dtype = np.dtype(f"<u{sequences['id_bytes'][0]}")
    input_ids, position_ids = (
        Ragged.from_binary(sequences[name], dtype).values
        for name in ("input_ids", "position_ids")
    )
    return input_ids.reshape(len(sequences), -1), position_ids.reshape(
        len(sequences), -1
    )


def _pieces(
    vocabulary: ByteBpe,
    packing: PackingConfig,
    dtype: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        tokens = vocabulary.encode(chunk["text"])
        token_ids = tokens.values.astype(dtype)
        offsets = tokens.offsets
        if packing.end_id is not None:
            token_ids = np.insert(token_ids, offsets[1:], packing.end_id)
            offsets = offsets + np.arange(len(offsets))
        segments, doc_indices = split_sequences(
            Ragged(token_ids, offsets), packing.sequence_length
        )
        doc_offsets = segments.offsets[:-1] - offsets[doc_indices]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "offset": doc_offsets,
                "ids": segments.to_binary(),
            }
        )


def _pack_shard(packing: PackingConfig, dtype: np.dtype, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "offset", "ids")])
    bins = best_fit_decreasing(
        Ragged.from_binary(rows["ids"], dtype).lengths, packing.sequence_length
    )
    order = np.argsort(bins, kind="stable")
    rows, bins = rows.take(order), bins[order]
    segments = Ragged.from_binary(rows["ids"], dtype)
    bin_offsets = np.append(find_run_starts(bins), len(bins)).astype(np.int32)
    n_tokens = np.diff(segments.offsets[bin_offsets]).astype(np.int32)
    segment_ends = (segments.offsets[1:] - segments.offsets[bin_offsets[bins]]).astype(
        np.int32
    )

    token_mask = np.arange(packing.sequence_length) < n_tokens[:, None]
    input_ids = np.full(token_mask.shape, packing.pad_id, dtype)
    position_ids = np.zeros(token_mask.shape, dtype)
    positions = np.arange(packing.sequence_length, dtype=dtype)
    input_ids[token_mask], position_ids[token_mask] = segments.values, np.concatenate(
        [positions[:size] for size in segments.lengths]
    )
    row_offsets = packing.sequence_length * np.arange(len(bin_offsets))
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(input_ids)),
            "row_no": np.arange(len(input_ids)),
            "n_tokens": n_tokens,
            "id_bytes": np.full(len(input_ids), dtype.itemsize, np.int32),
            "input_ids": Ragged(input_ids.ravel(), row_offsets).to_binary(),
            "position_ids": Ragged(position_ids.ravel(), row_offsets).to_binary(),
            "cu_seqlens": Ragged(
                np.insert(segment_ends, bin_offsets[:-1], 0),
                bin_offsets + np.arange(len(bin_offsets)),
            ).to_lists(),
            "doc_ids": pa.ListArray.from_arrays(
                bin_offsets, rows["doc_id"].combine_chunks()
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                bin_offsets, rows["offset"].combine_chunks()
            ),
        }
    )
