"""Bit-parallel banded sequence alignment, with one bit per diagonal of the band (Myers, 1999; Hyyrö, 2003)."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_INITIAL_BAND_MARGIN = 16
_MAX_CELLS_PER_CHUNK = 2**22


def is_within_edit_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_distance``.

    Such an alignment stays within a band of ``max_distance + 1`` diagonals. Most near-duplicates align
    within a much narrower band, which is tried first. Symbols must be nonzero, since 0 is used for padding.
    """
    shorter, longer = sorted((first, second), key=len)
    max_margin = (max_distance - (len(longer) - len(shorter))) // 2
    if max_margin < 0:
        return False
    margins = sorted({min(_INITIAL_BAND_MARGIN, max_margin), max_margin})
    return any(
        banded_edit_distance(shorter, longer, margin) <= max_distance
        for margin in margins
    )


def banded_edit_distance(shorter: np.ndarray, longer: np.ndarray, margin: int) -> int:
    """Return an upper bound on the edit distance, exact if the best alignment deviates at most ``margin`` diagonals."""
    distance = len(longer) - len(shorter)
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (distance + margin)
    # Bit i of ``vp`` / ``vn`` marks a +1 / -1 vertical delta in the DP matrix at row i of the band.
    # ``hp`` / ``hn`` are the horizontal equivalents, and ``d0`` marks a zero diagonal delta.
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for matches in _iter_match_bitmasks(shorter, longer, margin, width):
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        distance += not d0 & final_diagonal
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        d0 >>= 1
        vp, vn = hn | band_mask ^ (d0 | hp), d0 & hp
    return distance


def _iter_match_bitmasks(
    shorter: np.ndarray, longer: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield, for each symbol of ``shorter``, a bitmask of the diagonals on which it matches ``longer``."""
    padding = np.zeros(margin + 1, longer.dtype)
    bands = sliding_window_view(np.concatenate([padding[1:], longer, padding]), width)[
        : len(shorter)
    ]
    chunk_size = max(_MAX_CELLS_PER_CHUNK // width, 1)
    for start in range(0, len(shorter), chunk_size):
        is_match = (
            bands[start : start + chunk_size]
            == shorter[start : start + chunk_size, None]
        )
        packed = np.packbits(is_match, axis=1, bitorder="little")
        data, row_bytes = packed.tobytes(), packed.shape[1]
        yield from (
            int.from_bytes(data[i : i + row_bytes], "little")
            for i in range(0, len(data), row_bytes)
        )
