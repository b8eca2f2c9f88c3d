"""Vectorised byte-pair encoding (BPE) merges over flat NumPy arrays.

All words are concatenated into one symbol array. Each round finds every word's lowest-ranked pair with a segmented
minimum, merges its leftmost occurrence in all words at once, and compacts the array. Words with no mergeable pair are
removed from the working set, and the loop ends when it is empty.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

TOMBSTONE = -1

_NO_RANK = 2**30
# Each merge in a word takes one round, so longer words (e.g. a page of one letter) use an equivalent heap-based merge.
_MAX_VECTORISED_WORD_LENGTH = 512


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of symbols into a single int64 key."""
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """Maps each mergeable symbol pair to its rank and merged symbol. Lower ranks merge first."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self.pairs = pd.Index(pair_keys(*np.array(list(merges)).T))
        ranks, self.merged = np.array(list(merges.values())).T.copy()
        # Append a sentinel rank for failed lookups, which return index -1.
        self.ranks = np.append(ranks, _NO_RANK)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words. Each token replaces its first symbol; the rest become `TOMBSTONE`."""
        result = np.empty_like(symbols)
        is_short = lengths <= _MAX_VECTORISED_WORD_LENGTH
        for word_mask, merge_fn in (
            (is_short, self._merge_in_rounds),
            (~is_short, self._merge_off_heap),
        ):
            if word_mask.any():
                symbol_mask = np.repeat(word_mask, lengths)
                result[symbol_mask] = merge_fn(symbols[symbol_mask], lengths[word_mask])
        return result

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(pair_keys(left, right))

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words in vectorised rounds, storing each token at its first symbol's index."""
        result = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        pair_ids = np.append(self._find_pairs(symbols[:-1], symbols[1:]), -1)
        pair_ids[np.cumsum(lengths) - 1] = -1
        shifted_ranks = self.ranks << 32
        while len(lengths):
            ends = np.cumsum(lengths)
            starts = ends - lengths
            best = np.minimum.reduceat(
                shifted_ranks[pair_ids] | np.arange(len(pair_ids)), starts
            )
            has_merge = best >> 32 != _NO_RANK
            merge_idx = best[has_merge] & 0xFFFFFFFF

            result[positions[merge_idx]] = symbols[merge_idx] = self.merged[
                pair_ids[merge_idx]
            ]
            result[positions[merge_idx + 1]] = TOMBSTONE
            with_prev = merge_idx[merge_idx > starts[has_merge]]
            with_next = merge_idx[merge_idx + 2 < ends[has_merge]]
            pair_ids[merge_idx] = -1
            pair_ids[with_prev - 1] = self._find_pairs(
                symbols[with_prev - 1], symbols[with_prev]
            )
            pair_ids[with_next] = self._find_pairs(
                symbols[with_next], symbols[with_next + 2]
            )

            active = np.repeat(has_merge, lengths)
            active[merge_idx + 1] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            pair_ids = pair_ids[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1
        return result

    def _merge_off_heap(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        merges = dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )
        return np.concatenate(
            [
                _merge_long_word(word.tolist(), merges)
                for word in np.split(symbols, np.cumsum(lengths)[:-1])
            ]
        )


def _merge_long_word(
    symbols: list[int], merges: dict[int, tuple[int, int]]
) -> list[int]:
    """Apply merges to one long word by rank, then left to right. ``merges`` maps pair keys to (rank, merged symbol)."""
    end = len(symbols)
    prev_idx = list(range(-1, end))
    next_idx = list(range(1, end + 1))
    heap: list[int] = []

    def get_merge(left: int) -> tuple[int, int] | None:
        return (
            merges.get(symbols[left] << 32 | symbols[next_idx[left]])
            if left >= 0 and next_idx[left] < end
            else None
        )

    def push_candidate(left: int) -> None:
        if merge := get_merge(left):
            heapq.heappush(heap, merge[0] << 32 | left)

    for left in range(end):
        push_candidate(left)
    while heap:
        rank, left = divmod(heapq.heappop(heap), 2**32)
        if (merge := get_merge(left)) and merge[0] == rank:
            right = next_idx[left]
            symbols[left], symbols[right] = merge[1], TOMBSTONE
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols
