"""Fuzzy term matching by intersecting each word's Levenshtein automaton with a trie of the terms.

The automaton is simulated with one bit vector per edit count (Wu and Manber, 1992). The trie is traversed breadth
first for many words at once, and a branch is pruned as soon as the automaton has no active states.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from starloom.llm.arrays import expand_groups, sizes_to_offsets

# One edit is allowed if both the word and the term have at least four characters, and two if both have at least seven.
EDIT_LENGTH_THRESHOLDS = (4, 7)

# At most one edit is allowed within a term's prefix of this length, which prunes the trie near the root.
PREFIX_LENGTH = 3

# Automaton states are stored as the bits of a 32-bit integer.
MAX_TERM_LENGTH = 31 - len(EDIT_LENGTH_THRESHOLDS)

_MAX_BRANCHES = 2**19


def allowed_edits(length: np.ndarray | int) -> np.ndarray:
    return np.searchsorted(EDIT_LENGTH_THRESHOLDS, length, "right")


class TermTrie:
    """An array-backed trie of distinct terms. Nodes are numbered in level order, so a node's children are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {
            term[:length] for term in terms for length in range(1, len(term) + 1)
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes], np.int64
        )
        self._children = np.bincount(parents, minlength=len(prefix_to_node))
        self._first_child = sizes_to_offsets(self._children) + 1
        self._alphabet, self._letter = np.unique(
            [0, *(ord(prefix[-1]) for prefix in prefixes)], return_inverse=True
        )
        self._term = np.full(len(prefix_to_node), -1)
        self._term[[prefix_to_node[term] for term in terms]] = np.arange(len(terms))
        self._longest = max(map(len, terms), default=0)
        self._breadth = len(self._alphabet) + sum(
            len(prefix) == 2 for prefix in prefixes
        )

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return an array with one column per match and three rows: word index, term index and edit distance."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet_lookup = np.zeros(
            max(code_points.max(initial=0), self._alphabet[-1]) + 1, np.int32
        )
        alphabet_lookup[self._alphabet] = np.arange(len(self._alphabet))
        letters = alphabet_lookup.take(code_points)
        offsets = sizes_to_offsets(lengths)

        candidates = np.flatnonzero(
            lengths <= self._longest + len(EDIT_LENGTH_THRESHOLDS)
        )
        results = [np.empty((3, 0), np.int64)]
        for batch in np.array_split(
            candidates, len(candidates) * self._breadth // _MAX_BRANCHES + 1
        ):
            word_idx, position = expand_groups(lengths[batch])
            masks = np.zeros(len(batch) * len(self._alphabet), np.uint32)
            mask_idx = (
                word_idx * len(self._alphabet)
                + letters[offsets[batch][word_idx] + position]
            )
            np.add.at(masks, mask_idx, (2 << position).astype(np.uint32))
            results += [
                np.stack([batch[word_idx], term_idx, edits])
                for word_idx, term_idx, edits in self._walk(masks, lengths[batch])
            ]
        return np.concatenate(results, axis=1)

    def _walk(
        self, masks: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trie, yielding the word indices, term indices and edit distances of the matches at each level.

        Bit `n` of `states[e]` is set if a word's first `n` characters are within `e` edits of the node's prefix.
        `masks` holds, for each word and letter of the alphabet, a bitmask of that letter's positions in the word.
        """
        word_idx, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        accept_bits = (1 << lengths).astype(np.uint32)
        max_edits = allowed_edits(lengths)
        states = [
            np.full(len(word_idx), 2 ** (edits + 1) - 1, np.uint32)
            for edits in range(len(EDIT_LENGTH_THRESHOLDS) + 1)
        ]
        for depth in itertools.count(1):
            branch_idx, child_offset = expand_groups(self._children[node])
            if not len(branch_idx):
                return
            word_idx, node = (
                word_idx.take(branch_idx),
                self._first_child.take(node).take(branch_idx) + child_offset,
            )
            mask = masks.take(word_idx * len(self._alphabet) + self._letter.take(node))
            states = _advance_states([state.take(branch_idx) for state in states], mask)

            edit_limits = (
                np.minimum(max_edits, 1) if depth <= PREFIX_LENGTH else max_edits
            )
            states_at_limit = np.concatenate(states).take(
                edit_limits.take(word_idx) * len(word_idx) + np.arange(len(word_idx))
            )
            active = np.flatnonzero(
                states_at_limit & (2 * accept_bits - 1).take(word_idx)
            )
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )

            terminals = np.flatnonzero(self._term[node] >= 0)
            edits = sum(
                (state[terminals] & accept_bits[word_idx[terminals]]) == 0
                for state in states
            )
            is_match = edits <= np.minimum(
                max_edits[word_idx[terminals]], allowed_edits(depth)
            )
            yield word_idx[terminals][is_match], self._term[node[terminals]][
                is_match
            ], edits[is_match]


def _advance_states(states: list[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automaton by one trie character, as a match or as one edit (insertion, substitution or deletion)."""
    next_states = [states[0] << 1 & mask]
    for fewer_edits_state, state in itertools.pairwise(states):
        next_states.append(
            state << 1 & mask
            | fewer_edits_state
            | (fewer_edits_state | next_states[-1]) << 1
        )
    return next_states
