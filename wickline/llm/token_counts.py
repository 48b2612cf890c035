"""Per-document token counting. Requires no shuffle."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.batches import chunk_batches
from wickline.llm.byte_bpe import ByteBpe, load_byte_bpe
from wickline.llm.words import sanitize_text


def count_tokens(
    docs: DataFrame,
    tokenizer: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the UTF-8 bytes and byte-level BPE tokens of each document.

    Returns one row per input row: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    No tokens are added, and there is no truncation or padding; a special token in the text counts as one token.
    Null text is treated as empty. Ids are passed through, even if null or duplicated. Empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    schema = (
        StructType([texts.schema["doc_id"]])
        .add("n_bytes", "long")
        .add("n_tokens", "long")
    )
    return texts.mapInArrow(
        partial(_count_batch_tokens, load_byte_bpe(tokenizer)), schema
    )


def _count_batch_tokens(
    vocabulary: ByteBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        texts = chunk["text"]
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": n_bytes,
                "n_tokens": vocabulary.count(texts),
            }
        )
