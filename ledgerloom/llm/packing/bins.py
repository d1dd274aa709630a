"""Best-fit decreasing bin packing, and lower bounds on the optimal number of bins."""

from collections import defaultdict

import numpy as np

_STAIRCASES = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_index
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins, given a histogram of item lengths from 0 to the capacity.

    A dual feasible function transforms lengths so that items that fit in a bin still fit, which makes
    the transformed total divided by the capacity a lower bound. Following Fekete and Schepers (2001),
    this tries the identity and staircase functions. Each is applied after dropping items shorter than
    epsilon and rounding up those that leave less than epsilon free, for every epsilon up to half the capacity.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    steps = np.arange(1, _STAIRCASES + 1)[:, None]
    quotient, remainder = np.divmod((steps + 1) * lengths, capacity)
    transformed = np.vstack(
        [lengths, np.where(remainder == 0, steps * lengths, quotient * capacity)]
    )
    scaled_capacity = transformed[:, -1:]

    epsilon = np.arange(capacity // 2 + 1)
    prefix_sums = np.pad(np.cumsum(transformed * counts, axis=1), ((0, 0), (1, 0)))
    num_longer = counts.sum() - np.cumsum(counts)
    totals = (
        prefix_sums[:, capacity - epsilon + 1]
        - prefix_sums[:, epsilon]
        + scaled_capacity * num_longer[capacity - epsilon]
    )
    return int((-(-totals // scaled_capacity)).max())
