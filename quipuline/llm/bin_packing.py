"""Bin packing on a histogram of item sizes.

Items of equal size are interchangeable, so the input is one count per size and the solution is a list of
patterns, each with a bin count. Running time depends only on the bin capacity, not on the number of items.
``counts[size]`` is the number of items of that size, and ``len(counts) - 1`` is the capacity.
"""

from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A bin layout as ordered ``(size, item_count)`` runs, and the number of ``bins`` that use it."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Fix the bins known to be part of an optimal packing, then pack the rest with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(counts)
    return fixed + best_fit_decreasing(remaining)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Apply the Martello and Toth (1990) reduction and return the fixed bins and remaining counts.

    Set A dominates set B if B can be partitioned into groups that are each no larger than a distinct item
    of A. If a set of up to three items dominates all sets containing a given item, some optimal packing uses
    it as a bin. Removing items only eliminates competing sets, so the bin is repeated until its items run out.
    """
    counts, fixed = counts.copy(), []
    while True:
        n_fixed_before = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (completion := _find_dominant_completion(counts, size)) is not None
            ):
                sizes, items_per_bin = np.unique(
                    [size, *completion], return_counts=True
                )
                n_bins = int((counts[sizes] // items_per_bin).min())
                counts[sizes] -= items_per_bin * n_bins
                fixed.append(
                    BinPattern(
                        tuple(zip(sizes[::-1].tolist(), items_per_bin[::-1].tolist())),
                        n_bins,
                    )
                )
        if len(fixed) == n_fixed_before:
            return fixed, counts


def _find_dominant_completion(counts: np.ndarray, size: int) -> list[int] | None:
    """Return the sizes that form a dominant completion of an item's bin, or None if dominance is unproven."""
    other_counts = counts.copy()
    other_counts[size] -= 1
    residual = len(counts) - 1 - size
    # The checks below need at most three items of each size.
    candidates = np.repeat(
        np.arange(residual + 1), np.minimum(other_counts[: residual + 1], 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    rest = candidates[:-1]
    if largest == residual:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= residual:
        return None

    # At this point at most two more items fit. Pair each candidate with the largest earlier one that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    exceeds_largest = larger + smaller > largest
    if not exceeds_largest.any():
        return [largest]
    second = int(rest[rest <= residual - largest].max(initial=0))
    return [largest, second] if (smaller[exceeds_largest] <= second).all() else None


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin that fits it. Identical bins are filled in bulk."""
    capacity = len(counts) - 1
    patterns_by_residual = [[] for _ in counts]
    for size in np.flatnonzero(counts)[::-1].tolist():
        n_remaining, residual = int(counts[size]), size
        patterns_by_residual[capacity] = [BinPattern((), n_remaining)]
        while n_remaining:
            while not patterns_by_residual[residual]:
                residual += 1
            pattern = patterns_by_residual[residual].pop()
            n_items = min(residual // size, n_remaining)
            n_bins = min(pattern.bins, n_remaining // n_items)
            patterns_by_residual[residual - n_items * size].append(
                BinPattern((*pattern.runs, (size, n_items)), n_bins)
            )
            if n_bins < pattern.bins:
                patterns_by_residual[residual].append(
                    BinPattern(pattern.runs, pattern.bins - n_bins)
                )
            n_remaining -= n_items * n_bins
    return [
        pattern for patterns in patterns_by_residual[:capacity] for pattern in patterns
    ]
