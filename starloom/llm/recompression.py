"""Recompression (Jeż, 2015): parse identical passages into the same symbols, except near their boundaries.

Each round merges runs of a repeated symbol, then pairs of a "left" and a "right" symbol. A new symbol's name is a
hash of its parts, and a hash of that name determines its side. All tasks therefore compute the same names and sides
without a shared dictionary.

Each symbol also tracks its context: the range of words that determined it. Any occurrence of those words produces
the same symbol, so the symbols whose contexts lie within a window of words depend only on that window.
"""

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import GOLDEN_GAMMA, mix64, hash_spans

# Minimum fraction of a window that an anchor must cover, so that unrelated texts rarely share an anchor.
_ANCHOR_FRACTION = 1 / 6

# Each round merges about a quarter of all adjacent pairs. The extra rounds cover regions that merge more slowly.
_GROWTH_PER_ROUND = 4 / 3
_EXTRA_ROUNDS = 4

_NO_ANCHOR = np.iinfo(np.uint64).max


class Symbols(NamedTuple):
    """A sequence of symbols. Each covers the words `start:stop` and has the words `low:high` as its context."""

    name: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))


def compute_window_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return an anchor hash for each window `word_hashes[start:start + window]`.

    Identical windows always get the same anchor, and adjacent windows usually do. The anchor identifies the
    sufficiently long symbol with the narrowest context inside the window. A window with no such symbol, for example
    one inside a long run, falls back to the hash of the whole window.
    """
    min_length = max(2, int(window * _ANCHOR_FRACTION))
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    candidates = []
    for level in range(
        int(np.log(min_length) / np.log(_GROWTH_PER_ROUND)) + _EXTRA_ROUNDS
    ):
        symbols, new_runs = merge_runs(symbols, word_hashes)
        symbols, new_pairs = merge_pairs(symbols, level)
        for new_symbols in (new_runs, new_pairs):
            is_candidate = (new_symbols.stop - new_symbols.start >= min_length) & (
                new_symbols.high - new_symbols.low <= window
            )
            candidates.append(new_symbols.take(np.flatnonzero(is_candidate)))

    anchors = _min_rank_per_window(
        Symbols(*map(np.concatenate, zip(*candidates))), len(word_hashes), window
    )[starts]
    missing_idx = np.flatnonzero(anchors == _NO_ANCHOR)
    anchors[missing_idx] = hash_spans(
        word_hashes, starts[missing_idx], starts[missing_idx] + window
    )
    return anchors


def merge_runs(symbols: Symbols, word_hashes: np.ndarray) -> tuple[Symbols, Symbols]:
    """Merge each maximal run of a repeated symbol. Return the updated sequence and the new symbols."""
    # One word is usually enough to show that a neighbour is a different symbol. Only add its full context otherwise.
    first_words = word_hashes.take(symbols.start)
    last_words = word_hashes.take(symbols.stop - 1)
    padded = symbols._replace(
        low=np.minimum(symbols.low, symbols.start - 1),
        high=np.maximum(symbols.high, symbols.stop + 1),
    )
    extended = _extend_contexts(
        padded,
        left=last_words[1:] == last_words[:-1],
        right=first_words[:-1] == first_words[1:],
    )
    return _merge_symbols(extended, symbols.name[:-1] == symbols.name[1:])


def merge_pairs(symbols: Symbols, level: int) -> tuple[Symbols, Symbols]:
    """Merge each adjacent left-right pair of symbols. Return the updated sequence and the new symbols."""
    is_left = mix64(symbols.name, level).view(np.int64) < 0
    return _merge_symbols(
        _extend_contexts(symbols, left=~is_left[1:], right=is_left[:-1]),
        is_left[:-1] & ~is_left[1:],
    )


def _extend_contexts(symbols: Symbols, left: np.ndarray, right: np.ndarray) -> Symbols:
    """Extend contexts to include those of adjacent symbols.

    If `left[i]` is set, symbol `i + 1` includes the context of symbol `i`. If `right[i]` is set, the reverse applies.
    """
    low = symbols.low.copy()
    high = symbols.high.copy()
    for indices, offset in ((np.flatnonzero(left) + 1, -1), (np.flatnonzero(right), 1)):
        low[indices] = np.minimum(low[indices], symbols.low[indices + offset])
        high[indices] = np.maximum(high[indices], symbols.high[indices + offset])
    return symbols._replace(low=low, high=high)


def _merge_symbols(
    symbols: Symbols, merge_with_next: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge each flagged symbol with its successor. Return the updated sequence and the new symbols."""
    head_idx = np.flatnonzero(np.append(True, ~merge_with_next)[: len(symbols.name)])
    merged = symbols.take(head_idx)
    source_idx = np.flatnonzero(merge_with_next) + 1
    target_idx = source_idx - np.arange(1, len(source_idx) + 1)
    np.minimum.at(merged.low, target_idx, symbols.low[source_idx])
    np.maximum.at(merged.high, target_idx, symbols.high[source_idx])
    is_last = np.diff(target_idx, append=-1) != 0
    new_idx = target_idx[is_last]
    tail_idx = source_idx[is_last]
    merged.stop[new_idx] = symbols.stop[tail_idx]
    merged.name[new_idx] = mix64(
        merged.name[new_idx] * GOLDEN_GAMMA + symbols.name[tail_idx],
        tail_idx - head_idx[new_idx],
    )
    return merged, merged.take(new_idx)


def _min_rank_per_window(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """Return, for each window start, the minimum rank of the symbols whose context lies within the window.

    A rank packs the context width into the high bits and the symbol name into the low bits. Each symbol applies to a
    range of window starts, which is covered by two power-of-two ranges, as in a sparse table. Halving the ranges
    level by level propagates the minima down to individual starts.
    """
    width_bits = window.bit_length()
    widths = symbols.high - symbols.low
    ranks = widths.astype(np.uint64) << (64 - width_bits) | symbols.name >> width_bits
    levels = np.log2(window - widths + 1).astype(int)
    # Offset positions by one window, because a range can start before the first word.
    min_ranks = np.full(n_words + 2 * window, _NO_ANCHOR, np.uint64)
    for level in reversed(range(width_bits)):
        length = 2**level
        indices = np.flatnonzero(levels == level)
        min_ranks[length:] = np.minimum(min_ranks[length:], min_ranks[:-length])
        np.minimum.at(min_ranks, symbols.high[indices], ranks[indices])
        np.minimum.at(
            min_ranks, symbols.low[indices] + window + 1 - length, ranks[indices]
        )
    return min_ranks[window:]
