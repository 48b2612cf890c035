"""A blocked Bloom filter (Putze et al., 2007), built with Spark and probed inside tasks.

Each key maps to one 512-bit block, the size of a cache line, and sets one bit in each of its eight words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import Ragged, lengths_to_offsets

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Each word uses six bits of the key's hash. The block index is the hash modulo the block count, which is odd.
_HASH_SHIFTS = range(0, 6 * _WORDS_PER_BLOCK, 6)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as one row of 64-bit words per block."""

    blocks: np.ndarray

    @staticmethod
    def of(
        keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 32 * 2**20
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame. Past ``max_bytes``, more keys only add false positives."""
        n_bytes = min(keys.count() * bits_per_key // 8, max_bytes)
        n_blocks = max(n_bytes // _BLOCK_BYTES - 1, 0) | 1
        key_hash = F.xxhash64(*keys.columns)
        words = (
            F.bit_or(F.expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"))
            for shift in _HASH_SHIFTS
        )
        populated = (
            keys.select(key_hash.alias("hash"))
            .groupBy(F.pmod("hash", F.lit(n_blocks)))
            .agg(*words)
            .toArrow()
        )
        blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int64)
        blocks[populated[0].to_numpy()] = np.column_stack(
            [column.to_numpy() for column in populated.columns[1:]]
        )
        return BlockedBloomFilter(blocks)

    def possible(self, keys: Column) -> Column:
        """Filter an array column to the keys that may be in the Bloom filter. Only their hashes leave the JVM."""

        def probe(hashes: pa.Array) -> pa.Array:
            flat = hashes.flatten().to_numpy()
            bits = self.blocks[flat % len(self.blocks)] >> (
                flat[:, None] >> np.array(_HASH_SHIFTS) & 63
            )
            return Ragged(
                (bits & 1).all(axis=1),
                lengths_to_offsets(hashes.value_lengths().to_numpy()),
            ).to_lists()

        match_mask = F.arrow_udf(probe, "array<boolean>")(
            F.transform(keys, lambda key: F.xxhash64(key))
        )
        return F.array_compact(
            F.zip_with(keys, match_mask, lambda key, is_match: F.when(is_match, key))
        )
