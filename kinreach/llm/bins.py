"""Bin packing within one partition: a best-fit decreasing heuristic and a lower bound on the number of bins."""

import numpy as np

# Maximum number of steps to try for the dual feasible functions that round to halves, thirds and so on.
ROUNDING_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin that fits them."""
    assignments = np.empty(len(lengths), np.int64)
    num_bins = 0
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = (
        0  # bit r is set while some bin has a remaining capacity of exactly r
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        assignments[item] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return assignments


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the best lower bound on the number of bins from dual feasible functions (Fekete and Schepers, 2001).

    A dual feasible function transforms lengths so that any items that fit in one bin still do, so the transformed total
    bounds the number of bins. For a given threshold, shorter items count as zero, and items that leave less free space
    than the threshold count as a full bin. The remaining lengths are left unchanged or rounded down to discrete steps.
    Every combination of threshold and rounding is evaluated.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    large_item_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    roundings = [(sizes, capacity)]
    for steps in range(1, ROUNDING_STEPS + 1):
        quotient, remainder = np.divmod((steps + 1) * sizes, capacity)
        roundings.append(
            (
                np.where(remainder == 0, steps * sizes, quotient * capacity),
                steps * capacity,
            )
        )

    def compute_bound(transformed_sizes: np.ndarray, bin_size: int) -> int:
        cumulative_totals = np.cumsum(counts * transformed_sizes)
        medium_item_totals = (
            cumulative_totals[capacity - thresholds] - cumulative_totals[thresholds - 1]
        )
        return int((large_item_counts - (-medium_item_totals // bin_size)).max())

    return max(compute_bound(*rounding) for rounding in roundings)
