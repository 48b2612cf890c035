"""Helpers for converting between Arrow batches and NumPy arrays inside tasks, in chunks of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``column`` each. Larger values are never split."""
    for batch in batches:
        for start, end in iter_chunk_bounds(batch[column]):
            yield batch[start:end]
        release_memory()


def releasing(
    step: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Decorate a batch generator to call :func:`release_memory` after it is exhausted and its locals are freed."""

    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        yield from step(*args)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return freed memory to the operating system.

    Spark reuses Python workers across tasks, so each would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Iterate over the start and end row indices of the chunks used by :func:`chunk_batches`."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    return pairwise(
        [*find_run_starts(offsets[:-1] // CHUNK_BYTES).tolist(), len(values)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_start_per_position(*columns: np.ndarray) -> np.ndarray:
    """Return, for each position, the start index of its run of equal values."""
    starts = find_run_starts(*columns)
    return np.repeat(starts, np.diff(starts, append=len(columns[0])))


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length sequences, where sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_binary(
        array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
    ) -> "Ragged":
        """Reinterpret the bytes of a string or binary array as ``dtype``. Nulls become empty sequences."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        if len(array) == 0 or data is None:
            return Ragged(np.empty(0, dtype), np.zeros(len(array) + 1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the sequence index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the sequences at ``indices``, in that order."""
        lengths = self.lengths[indices]
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(
            self.offsets[indices] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return Ragged(self.values[positions], offsets)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per sequence."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, offsets, data]
        ).cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.offsets))


def split_sequences(sequences: Ragged, max_length: int) -> tuple[Ragged, np.ndarray]:
    """Split sequences into consecutive chunks of at most ``max_length``. Also return each chunk's sequence index."""
    counts = -(-sequences.lengths // max_length)
    seq_ids = np.repeat(np.arange(len(counts)), counts)
    starts = sequences.offsets[seq_ids] + max_length * (
        np.arange(len(seq_ids)) - lengths_to_offsets(counts)[seq_ids]
    )
    return Ragged(sequences.values, np.append(starts, len(sequences.values))), seq_ids
