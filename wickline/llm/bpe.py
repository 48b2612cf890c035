"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a vocabulary lookup table.

Spark splits the texts into words and counts them, each distinct word is tokenized once, and the token ids
are joined back by position. The join is split by word frequency to avoid skew. The most frequent words, a
bounded set that covers most of any corpus, use a broadcast join and are never shuffled. Only the remaining
rare words use a shuffle join, and their token ids then replace the placeholders left in their documents.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from wickline.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    lengths_to_offsets,
    chunk_batches,
    releasing,
)
from wickline.llm.rows import quote_identifier
from wickline.llm.vocabularies import byte_alphabet, token_id_dtype
from wickline.llm.words import WHITESPACE_PATTERN, sanitize_text
from wickline.scratch import materialize

_BYTES_PER_ENTRY = 48
# Sending a row to Python costs several times more than a lookup, so multiple keys are packed into each row.
_KEYS_PER_ROW = 8
# For tokenizers that encode whitespace, each word keeps its leading whitespace.
_WORD_BOUNDARY_PATTERN = rf"(?<=[\p{{L}}\p{{N}}\p{{P}}])(?={WHITESPACE_PATTERN})"
_SPACING_SAMPLE = ["It's", " a", "  well-spaced", "\n\ttext,", " 42", " \n"]


def encode(
    docs: DataFrame,
    tokenizer: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Tokenize each document, returning one row per input row with ``doc_id`` and the token ``ids``.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file, and must either be byte-level or drop whitespace.
    No special tokens, truncation or padding are applied. At most ``broadcast_bytes`` of the word lookup table
    are broadcast; this limit does not affect the result. Null text is treated as empty and has no tokens.
    Null and duplicate document ids are passed through. Empty input returns no rows.
    """
    model = _load_tokenizer(tokenizer)
    dtype = token_id_dtype(max(model.get_vocab().values()))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    # The content hash distinguishes rows that share an id.
    doc_key = F.struct("doc_id", F.xxhash64("text").alias("content")).alias("head")
    doc_words = texts.select(doc_key, _split_words(F.col("text"), model).alias("words"))
    words = doc_words.select(
        "head", F.posexplode_outer("words").alias("position", "word")
    )

    lookup = _build_word_lookup(words, model, dtype)
    is_frequent = _frequent_word_filter(lookup, broadcast_bytes)
    frequent_lookup = lookup.filter(is_frequent).select("word", "part")
    rare_tokens = materialize(
        words.join(F.broadcast(frequent_lookup), "word", "left_anti")
        .join(lookup.filter(~is_frequent).select("word", "part"), "word")
        .repartition("head")
        .groupBy("head")
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "part")))["part"].alias(
                "fillers"
            )
        )
    )
    with_placeholders = _join_by_position(
        doc_words, frequent_lookup, missing=b"\xff" * dtype.itemsize
    )
    joined = with_placeholders.join(rare_tokens, "head", "left").select(
        "head.doc_id", "whole", "fillers"
    )
    schema = joined.select("doc_id", F.lit(None).cast("array<int>").alias("ids")).schema
    return joined.mapInArrow(partial(_fill_missing_tokens, dtype), schema)


def decode(
    encoded: DataFrame,
    tokenizer: str | Path,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode ``ids_col`` into ``text_col``, dropping ``ids_col`` and replacing any existing ``text_col``.

    Special tokens are included, and null or unknown ids are skipped. A null or empty array gives an empty string.
    A byte-level tokenizer round-trips the text; a tokenizer without a decoder joins its tokens with spaces.
    """
    model = _load_tokenizer(tokenizer)
    separator, pieces = _pieces(model)
    other_cols = {
        f"_{i}": name for i, name in enumerate(encoded.drop(ids_col, text_col).columns)
    }
    head = F.struct(
        F.lit(True),
        *(
            encoded[quote_identifier(name)].alias(field)
            for field, name in other_cols.items()
        ),
    )
    lookup = encoded.sparkSession.createDataFrame(pieces)
    decoded = _join_by_position(
        encoded.select(head, ids_col), materialize(lookup), missing=b""
    )
    text = F.make_valid_utf8(
        F.substr("whole", F.lit(len(separator) + 1)).cast("string")
    )
    passthrough_cols = (
        F.col("head")[field].alias(name) for field, name in other_cols.items()
    )
    return decoded.select(*passthrough_cols, text.alias(text_col))


def _load_tokenizer(path: str | Path) -> Tokenizer:
    model = Tokenizer.from_file(str(path))
    model.no_truncation()
    model.no_padding()
    return model


def _split_words(text: Column, model: Tokenizer) -> Column:
    """Split the text at boundaries that do not affect its tokenization."""

    def encode_parts(parts: list[str]) -> list[int]:
        return [
            token
            for part in parts
            for token in model.encode(part, add_special_tokens=False).ids
        ]

    sample = "".join(_SPACING_SAMPLE)
    if encode_parts(sample.split()) == encode_parts([sample]):
        # Splitting on a single character avoids a regex. The tokenizer drops any other whitespace itself.
        for separator in "\n\t":
            text = F.replace(text, F.lit(separator), F.lit(" "))
        return F.split(text, " ")
    if encode_parts(_SPACING_SAMPLE) == encode_parts([sample]):
        return F.split(text, _WORD_BOUNDARY_PATTERN)
    raise ValueError(
        "This tokenizer's tokens reach across words, so it cannot encode them one at a time."
    )


def _build_word_lookup(
    words: DataFrame, model: Tokenizer, dtype: np.dtype
) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and its token ids packed into the binary column ``part``."""
    counts = words.groupBy("word").count()
    encoder = partial(_encode_words, model.to_str(), dtype)
    return materialize(
        counts.mapInArrow(encoder, "word string, count long, part binary")
    )


@releasing
def _encode_words(
    spec: str, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = Tokenizer.from_str(spec)
    # Disable the cache: words are distinct, and it would outlive the tokenizer, growing worker memory with each task.
    model.model._resize_cache(0)
    for batch in batches:
        words = batch["word"].to_numpy(zero_copy_only=False).tolist()
        tokens = model.encode(words, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(tokens.word_ids, np.int64), minlength=len(words))
        yield batch.append_column(
            "part",
            Ragged(
                np.array(tokens.ids, dtype), lengths_to_offsets(lengths)
            ).to_binary(),
        )


def _frequent_word_filter(lookup: DataFrame, max_bytes: int) -> Column:
    """Return a predicate that selects the most frequent words that fit in ``max_bytes``.

    Words are ranked in a few thousand buckets: by the logarithm of their count per byte, then by hash.
    """
    entry_bytes = F.octet_length("word") + F.octet_length("part") + _BYTES_PER_ENTRY
    bucket = 16 * F.floor(4 * F.log2(F.col("count") / entry_bytes)) + F.pmod(
        F.hash("word"), 16
    )
    for bucket_id, n_bytes in sorted(
        lookup.groupBy(bucket).agg(F.sum(entry_bytes)).collect(), reverse=True
    ):
        max_bytes -= n_bytes
        if max_bytes < 0:
            return bucket > bucket_id
    return F.lit(True)


@releasing
def _fill_missing_tokens(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    placeholder = np.iinfo(dtype).max
    for chunk in chunk_batches(batches, "whole"):
        partial_ids = Ragged.from_binary(chunk["whole"], dtype)
        rare_ids = Ragged.from_binary(chunk["fillers"].flatten(), dtype)
        repeats = np.ones(len(partial_ids.values), np.int64)
        repeats[partial_ids.values == placeholder] = rare_ids.lengths
        ids = np.repeat(partial_ids.values, repeats)
        ids[ids == placeholder] = rare_ids.values
        filled = Ragged(
            ids.astype(np.int32), lengths_to_offsets(repeats)[partial_ids.offsets]
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": filled.to_lists()})


def _pieces(model: Tokenizer) -> tuple[bytes, pa.Table]:
    """Return the token separator and a lookup table from ``id`` to ``part``, the separator plus the token's bytes."""
    vocabulary = model.get_vocab()
    if model.decoder is None:
        separator, token_bytes = b" ", [token.encode() for token in vocabulary]
    elif isinstance(model.decoder, decoders.ByteLevel):
        byte_map = {character: byte for byte, character in enumerate(byte_alphabet())}
        separator = b""
        token_bytes = [
            (
                bytes(map(byte_map.get, token))
                if set(token) <= byte_map.keys()
                else token.encode()
            )
            for token in vocabulary
        ]
    else:
        raise ValueError(
            "Only byte-level tokenizers and those without a decoder can be decoded piece by piece."
        )
    parts = [separator + token for token in token_bytes]
    return separator, pa.table(
        {
            "id": pa.array(vocabulary.values(), pa.int32()),
            "part": pa.array(parts, pa.binary()),
        }
    )


def _join_by_position(
    sequences: DataFrame, lookup: DataFrame, missing: bytes
) -> DataFrame:
    """Look up the keys of each (head, key array) row, returning ``head`` and the concatenated parts as ``whole``.

    ``lookup`` maps each key to a binary part and must be small enough to broadcast. The explode and broadcast
    joins keep each sequence's rows contiguous and ordered, so they can be concatenated in a streaming pass,
    avoiding the sort and shuffle of a ``groupBy``.
    """
    starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("keys"), F.lit(1)), F.lit(_KEYS_PER_ROW)
    )
    slices = F.transform(starts, lambda start: F.slice("keys", start, _KEYS_PER_ROW))
    df = sequences.toDF("head", "keys").select(
        "head", F.posexplode(slices).alias("position", "run")
    )
    parts = []
    for i in range(_KEYS_PER_ROW):
        key_col, part_col = f"key_{i}", f"part_{i}"
        df = df.join(
            F.broadcast(lookup.toDF(key_col, part_col)),
            F.get("run", i) == F.col(key_col),
            "left",
        )
        parts.append(
            F.coalesce(part_col, F.when(F.size("run") > i, missing).otherwise(b""))
        )
    head = F.when(F.col("position") == 0, F.col("head"))
    parts_df = df.select(head.alias("head"), "position", F.concat(*parts).alias("part"))
    return parts_df.mapInArrow(
        _concatenate_parts, parts_df.select("head", F.col("part").alias("whole")).schema
    )


@releasing
def _concatenate_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_document(batches):
        positions = batch["position"].to_numpy()
        if np.any((positions != 0) & (np.diff(positions, prepend=-1) != 1)):
            raise RuntimeError("The parts of a document did not arrive in order.")
        doc_starts = np.flatnonzero(positions == 0)
        parts = Ragged.from_binary(batch["part"])
        documents = Ragged(
            parts.values, parts.offsets[np.append(doc_starts, len(batch))]
        )
        yield pa.record_batch(
            {"head": batch["head"].take(doc_starts), "whole": documents.to_binary()}
        )


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches that end on document boundaries."""
    buffered, n_bytes = [], 0
    for batch in batches:
        doc_starts = (
            np.flatnonzero(batch["position"].to_numpy() == 0)
            if n_bytes >= CHUNK_BYTES
            else []
        )
        if len(doc_starts):
            yield pa.concat_batches([*buffered, batch[: doc_starts[-1]]])
            buffered = []
            n_bytes = 0
            batch = batch[doc_starts[-1] :]
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
    if buffered:
        yield pa.concat_batches(buffered)
