"""Suffix array for one corpus shard, with vectorised search over many query suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Matches(NamedTuple):
    """The first ``depth`` symbols of query suffix ``suffixes[i]`` occur at positions ``order[low[i]:high[i]]``."""

    depth: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Index over integer ``symbols``. Negative symbols never match, and the last symbol must be negative."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.where(symbols < 0, -1 - np.arange(len(symbols)), symbols)
        self.order = _sort_suffixes(self._symbols)

    def search(self, query: np.ndarray, exhaustive_depth: int) -> Iterator[Matches]:
        """Binary-search every suffix of ``query``, extending each match by one symbol per step until it fails.

        ``query`` must end in a sentinel that does not occur in the shard. Beyond ``exhaustive_depth``, a
        suffix is pruned once all its matches are contained in those of the preceding suffix, which keeps
        the cost linear for long exact duplicates.
        """
        suffixes = np.arange(len(query))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            targets = query[suffixes + depth]
            prev_counts = high - low
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            is_active = high > low
            if depth >= exhaustive_depth:
                is_active[1:] &= (np.diff(suffixes) > 1) | (
                    (high - low)[:-1] < prev_counts[1:]
                )
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]
            depth = depth + 1
            yield Matches(depth, suffixes, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = self._symbols[self.order[middle] + depth] < targets[pending]
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    order = np.argsort(symbols)
    rank = np.empty_like(order)
    tied = np.arange(len(order))
    keys = symbols[order]
    step = 1
    while True:
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.r_[is_group_start[1:], True])]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * len(order) + rank[suffixes + step]
        key_order = np.argsort(keys)
        order[tied], keys, step = suffixes[key_order], keys[key_order], 2 * step
