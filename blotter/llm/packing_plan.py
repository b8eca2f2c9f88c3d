"""Bin packing on a histogram of lengths: the Martello-Toth reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so sequences are planned as patterns with a repeat count. Time and memory
depend only on sequence capacity, not on the number of pieces. See Martello and Toth, "Lower bounds and reduction
procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout, given as ``runs`` of (length, piece count), and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack all pieces, given the piece count for each length from 1 to ``capacity``."""
    fixed_patterns, remaining = fix_dominant_sets(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three pieces that belong to some optimal packing, and the remaining histogram."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (
                    partners := _find_dominant_partners(
                        counts, length, capacity - length
                    )
                )
                is not None
            ):
                # Removing pieces only eliminates alternatives, so the set stays dominant while enough pieces remain.
                runs = tuple(Counter([length, *partners]).items())
                num_sequences = min(
                    int(counts[size]) // num_pieces for size, num_pieces in runs
                )
                for size, num_pieces in runs:
                    counts[size] -= num_pieces * num_sequences
                fixed_patterns.append(PackingPattern(runs, num_sequences))
                changed = True
    return fixed_patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_partners(
    counts: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Return the lengths of a dominant set to pack with a piece of ``length``, or None if dominance cannot be proven.

    The set must dominate every other way to fill ``free_space``. Set A dominates set B if B's pieces can be grouped so
    that each group is no longer than a distinct piece of A. The two sets can then be swapped in any packing.
    """
    available = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    others = candidates[:-1]
    if longest == free_space:
        return [longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two pieces fit. Pair each candidate with the longest preceding candidate that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if (longer + shorter).max(initial=0) <= longest:
        return [longest]
    second = int(others[others <= free_space - longest].max(initial=0))
    return [longest, second] if shorter.max() <= second else None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""
    bins = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern = bins.pop(bisect_left(bins, (length,)))
            # The selected sequence remains the best fit until it cannot hold another piece of this length.
            count = min(free_space // length, remaining)
            num_filled = min(pattern.sequences, remaining // count)
            remaining -= num_filled * count
            insort(
                bins,
                (
                    free_space - count * length,
                    PackingPattern((*pattern.runs, (length, count)), num_filled),
                ),
            )
            if num_filled < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.runs, pattern.sequences - num_filled),
                    ),
                )
    return [pattern for _, pattern in bins if pattern.runs]
