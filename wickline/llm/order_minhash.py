"""Order MinHash sketches of word shingles (Marçais et al., 2019) and the edit similarity they approximate."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickline.llm.alignment import is_within_edit_distance
from wickline.llm.batches import Ragged, run_start_per_position
from wickline.llm.words import rolling_hashes, mix64, split_words, hash_words

_MAX_HASHES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing (LSH) for the edit similarity of texts.

    A text is represented as a sequence of shingles: n-grams of ``shingle_words`` lower-cased words. The
    similarity of two texts is one minus the edit distance between their sequences divided by the longer length.

    Shingles are labelled with their occurrence index, and each of the ``tables`` hash functions keeps the
    ``picks`` shingles with the smallest hashes, in text order. At the default threshold, two similar texts have
    a Jaccard similarity of at least 2/3, so they collide in a given table with a probability of about (2/3)**4.
    The false negative rate across all tables is about 1e-3, falling to 1e-8 at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    tables: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.tables) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts at least 1."
            )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return each text's shingle hashes, which are never 0. Texts with too few words are padded to one shingle."""
        words, offsets = split_words(pc.utf8_lower(texts))
        pad_lengths = np.maximum(self.shingle_words - np.diff(offsets), 0)
        padded = np.insert(hash_words(words)[0], np.repeat(offsets[1:], pad_lengths), 0)
        offsets[1:] += np.cumsum(pad_lengths)
        hashes = rolling_hashes(padded, self.shingle_words) | np.uint64(1)
        return (
            hashes[start : end - self.shingle_words + 1]
            for start, end in zip(offsets, offsets[1:])
        )

    def buckets(self, texts: pa.Array) -> Ragged:
        """Return each text's LSH bucket keys: one hash of its sketch per table."""
        multipliers = (
            2
            * np.random.default_rng(self.seed).integers(
                2**63, size=(self.tables, 1), dtype=np.uint64
            )
            + 1
        )
        sketches = np.zeros((len(texts), self.tables, self.picks), np.uint64)
        for sketch, shingles in zip(sketches, self.shingles(texts), strict=True):
            labelled_shingles = hash_with_occurrence_index(shingles)
            n_picks = min(self.picks, len(shingles))
            # Store each shingle's position in the low bits of its hash.
            position_mask = np.uint64((1 << len(shingles).bit_length()) - 1)
            chunk_size = max(_MAX_HASHES_PER_CHUNK // len(shingles), 1)
            for start in range(0, self.tables, chunk_size):
                hashes = multipliers[start : start + chunk_size] * labelled_shingles
                hashes &= ~position_mask
                hashes |= np.arange(len(shingles), dtype=np.uint64)
                hashes.partition(n_picks - 1)
                sketch[start : start + chunk_size, :n_picks] = labelled_shingles[
                    np.sort(hashes[:, :n_picks] & position_mask)
                ]
        keys = multipliers.T
        for i in range(self.picks):
            keys = mix64(keys + sketches[:, :, i])
        return Ragged(
            keys.ravel().view(np.int64), self.tables * np.arange(len(texts) + 1)
        )

    def allowed_edits(self, n_shingles: int) -> int:
        """Return the maximum edit distance that meets the threshold when the longer text has ``n_shingles``."""
        return math.floor((1 - self.threshold) * n_shingles + 1e-9)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        shorter, longer = sorted((left, right), key=len)
        max_edits = self.allowed_edits(len(longer))
        sorted_shorter = np.sort(shorter)
        # Each shingle missing from the shorter text costs an edit; this lower bound rejects most dissimilar pairs early.
        n_missing = np.count_nonzero(
            sorted_shorter.take(np.searchsorted(sorted_shorter, longer), mode="clip")
            != longer
        )
        return n_missing <= max_edits and is_within_edit_distance(
            shorter, longer, max_edits
        )


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its number of previous occurrences."""
    occurrence_indices = np.zeros(len(shingles), np.uint64)
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        occurrence_indices[np.argsort(shingles, kind="stable")] = np.arange(
            len(shingles)
        ) - run_start_per_position(sorted_shingles)
    return mix64(mix64(shingles + occurrence_indices))
