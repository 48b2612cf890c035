"""Best-fit-decreasing bin packing with a segment tree over the remaining capacities (Ding et al., 2024)."""

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id. Items go into the fullest bin that fits, longest first, with ties in input order."""
    bin_ids = np.empty(len(lengths), np.int64)
    open_bins, n_bins = _BinCapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if best_fit := open_bins.take_tightest(length):
            bin_id, remaining = best_fit
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        bin_ids[item] = bin_id
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids


class _BinCapacityTree:
    """A max segment tree of bins by remaining capacity. Leaf ``r`` holds ``r`` if any bin has that capacity left."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins.setdefault(remaining, []).append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``length`` and return its id and remaining capacity, or None."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, leaf_index: int, value: int) -> None:
        node = self._leaves + leaf_index
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])
