"""Hilbert curve orderings of vectors, with a separate random projection and shift per curve (Liao et al., 2001)."""

from dataclasses import dataclass

import numpy as np

_KEY_BITS = 63


@dataclass(frozen=True)
class ShiftedCurves:
    """Shifted Hilbert curves. ``axes`` has one column per curve axis; ``marks`` holds each axis's sample quantiles."""

    n_curves: int
    axes: np.ndarray
    marks: np.ndarray
    shifts: np.ndarray

    @staticmethod
    def fit(
        sample: np.ndarray, n_curves: int, axes_per_curve: int, seed: int
    ) -> "ShiftedCurves":
        """Draw random axes, orthogonal where the dimensionality allows, and fit their quantiles on ``sample``."""
        if not 1 <= axes_per_curve <= _KEY_BITS or n_curves < 1:
            raise ValueError(
                f"There must be a curve, and each needs from 1 to {_KEY_BITS} axes."
            )
        rng = np.random.default_rng(seed)
        n_dimensions = sample.shape[1]
        n_axes = n_curves * axes_per_curve
        shape = (n_dimensions, min(n_dimensions, n_axes))
        bases = [
            np.linalg.qr(rng.normal(size=shape))[0]
            for _ in range(0, n_axes, n_dimensions)
        ]
        axes = np.hstack(bases)[:, :n_axes]
        return ShiftedCurves(
            n_curves, axes, np.sort((sample @ axes).T), rng.random(n_axes)
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert indices, with one row per vector and one column per curve."""
        levels = np.linspace(0, 1, self.marks.shape[1])
        projected = self.axes.T @ vectors.T
        cdf = np.array(
            [
                np.interp(x, quantiles, levels)
                for x, quantiles in zip(projected, self.marks, strict=True)
            ]
        )
        bits = min(_KEY_BITS * self.n_curves // len(self.shifts), 32)
        # The grid is twice as wide as the data range, so each curve can shift the data by a different offset.
        cells = ((cdf + self.shifts[:, None]) / 2 * 2**bits).astype(np.int64)
        return np.stack(
            [hilbert_index(curve, bits) for curve in np.split(cells, self.n_curves)],
            axis=1,
        )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of grid coordinates (Skilling, 2004)."""
    axes = cells.copy()
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the index.
    index = np.zeros(cells.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
