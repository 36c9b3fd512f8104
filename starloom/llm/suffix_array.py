"""Suffix array over one shard of a corpus, with vectorized search for many patterns at once."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import run_start_mask

# Terminates a suffix or pattern and never matches. Every symbol array must end with it.
SEPARATOR_SYMBOL = 0


class Matches(NamedTuple):
    """The `length` symbols starting at each position in `patterns` match exactly the suffixes `order[low:high]`."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """`order` holds the start of every suffix of `symbols`, sorted lexicographically up to the next separator."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.symbols = symbols
        self.order = _sort_suffixes(symbols)

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Binary-search every suffix of `patterns`, yielding the matches of each length until none remain."""
        active = np.flatnonzero(patterns != SEPARATOR_SYMBOL)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.order))
        for depth in itertools.count():
            targets = patterns[active + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            is_match = (low < high) & (targets != SEPARATOR_SYMBOL)
            if not is_match.any():
                return
            active = active[is_match]
            low = low[is_match]
            high = high[is_match]
            yield Matches(depth + 1, active, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    order = np.flatnonzero(symbols != SEPARATOR_SYMBOL)
    # Each separator gets a unique rank below all suffix ranks, so ties never extend past a separator.
    rank = np.arange(size)
    tied = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(tied):
        sort_idx = np.argsort(keys)
        order[tied] = order[tied][sort_idx]
        is_group_start = run_start_mask(keys[sort_idx])
        rank[order[tied]] = size + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = rank[order[tied]] * 2 * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order
