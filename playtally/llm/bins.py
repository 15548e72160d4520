"""Bin packing within a single task: best-fit decreasing, and lower bounds that can prove a packing optimal."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Equal lengths are placed in input order."""
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask, num_bins = (
        0,
        0,
    )  # Bit r of the mask is set if some bin has exactly r units free
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual-feasible function rescales lengths so that items that fit in one bin still fit. The rescaled
    volume is then a lower bound. This takes the maximum over two families and their compositions (Fekete and
    Schepers, "New classes of fast lower bounds for bin packing problems", 2001). The first ignores items
    below a threshold and counts items that leave less free space than the threshold as full bins. The second
    rounds down to multiples of 1/k of the capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def max_bound_over_thresholds(rescaled_sizes: np.ndarray) -> int:
        prefix_sums = np.append(0, np.cumsum(rescaled_sizes * counts))
        medium_item_volume = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int(
            (
                large_item_counts - (-medium_item_volume // rescaled_sizes[capacity])
            ).max()
        )

    rounded_sizes = (
        np.where(
            (k + 1) * sizes % capacity == 0,
            k * sizes,
            (k + 1) * sizes // capacity * capacity,
        )
        for k in range(1, _ROUNDING_STEPS + 1)
    )
    return max(map(max_bound_over_thresholds, [sizes, *rounded_sizes]))
