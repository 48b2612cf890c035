"""Word splitting and n-gram hashing. A word is a maximal run of characters other than ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.llm.batches import lengths_to_offsets

WHITESPACE_BYTES = b" \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column)), F.lit(""))


def count_words(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning a flat array of words and each text's offset into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            parts.offsets.to_numpy()
        ],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per word, as an array of shape ``(2, len(words))``."""
    encoded = words.cast(pa.binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    return (
        np.frombuffer(digests, np.uint64)
        .reshape(-1, 2)
        .T.take(encoded.indices.to_numpy(), axis=1)
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive hashes, indexed by start. Each pass doubles the width, up to ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = values ^ (values >> np.uint64(32))
    # The odd number nearest to 2**64 divided by the golden ratio.
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
