"""Bin packing for one group of items: the Martello and Toth (1990) reduction, followed by best fit decreasing.

Sizes are small integers, so the reduction operates on a histogram of sizes rather than on individual items.
"""

from collections import defaultdict

import numpy as np


def pack_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset in that bin. Equal-sized items are assigned in input order."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    bins = fix_dominant_bins(counts, capacity)
    bins += best_fit_decreasing(counts, capacity)

    slot_sizes = np.array([size for bin_items in bins for size in bin_items], np.int64)
    slot_bins = np.repeat(np.arange(len(bins)), [len(bin_items) for bin_items in bins])
    global_offsets = np.cumsum(slot_sizes) - slot_sizes
    slot_offsets = (
        global_offsets - global_offsets[np.searchsorted(slot_bins, slot_bins)]
    )
    slots = np.empty(len(sizes), np.int64)
    slots[np.argsort(sizes, kind="stable")] = np.argsort(slot_sizes, kind="stable")
    return slot_bins[slots], slot_offsets[slots]


def fix_dominant_bins(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Return bins of up to three items guaranteed to be in an optimal packing, and remove their items from `counts`.

    Removing items only eliminates alternatives, so a dominant bin is repeated while enough of its items remain.
    """
    bins, prev_num_bins = [], -1
    while len(bins) > prev_num_bins:
        prev_num_bins = len(bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (
                bin_items := _find_dominant_bin(counts, size, capacity)
            ):
                required_counts = np.bincount(bin_items, minlength=len(counts))
                repeats = int(
                    min(
                        counts[item_size] // required_counts[item_size]
                        for item_size in bin_items
                    )
                )
                counts -= repeats * required_counts
                bins += [bin_items] * repeats
    return bins


def _find_dominant_bin(
    counts: np.ndarray, size: int, capacity: int
) -> list[int] | None:
    """Return a bin that dominates all others containing an item of `size`, or None if the checks find none.

    Bin A dominates bin B if B's items can be partitioned into groups that each fit in place of a distinct item of A.
    """
    residual = capacity - size
    other_counts = counts[: residual + 1] - (np.arange(residual + 1) == size)
    # None of the checks below needs more than four items of each size.
    candidates = np.repeat(np.arange(residual + 1), np.minimum(other_counts, 4))
    if len(candidates) == 0:
        return [size]
    largest = int(candidates[-1])
    max_extra_items = np.count_nonzero(np.cumsum(candidates[:3]) <= residual)
    if largest == residual or max_extra_items == 1:
        return [size, largest]
    if max_extra_items > 2:
        return None

    partner_indices = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[partner_indices])[
        partner_indices >= 0
    ].max() <= largest:
        return [size, largest]
    if partner_indices[-1] < 0:
        return None
    # The best pair containing the largest item dominates, unless two items larger than `partner_size` fit together.
    partner_size = int(candidates[partner_indices[-1]])
    competing_pair = candidates[candidates > partner_size][:2]
    return (
        [size, largest, partner_size]
        if len(competing_pair) < 2 or competing_pair.sum() > residual
        else None
    )


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[list[int]]:
    """Assign items in decreasing size order, each to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    bins_by_residual = defaultdict(list)
    # Bit r is set while some bin has a residual capacity of exactly r.
    residual_mask = 0
    for size in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            bin_items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, bin_items = capacity, []
            bins.append(bin_items)
        bin_items.append(size)
        bins_by_residual[residual - size].append(bin_items)
        residual_mask |= 1 << (residual - size)
    return bins
