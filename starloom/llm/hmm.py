"""A hidden Markov model over symbol sequences, with Baum-Welch training on Spark and exact likelihoods.

The forward and backward recursions are vectorized over all sequences in a block, one time step at a time. Each
training iteration scans all sequences. Expected counts are accumulated per partition and then summed by symbol in
Spark, so only the totals are collected to the driver.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import expand_groups, sizes_to_offsets
from starloom.llm.blocks import split_into_blocks

# Sequences are stored as binary arrays of this dtype, which limits the vocabulary size.
SYMBOL_DTYPE = np.dtype("<u2")
MAX_SYMBOLS = 2**16

# A high self-transition probability lets states pool evidence over many tokens, so they diverge within a few iterations.
_INITIAL_SELF_TRANSITION_PROB = 0.99


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Model probabilities, indexed as `initial[state]`, `transition[state, next_state]` and `emission[symbol, state]`."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(
        cls, frequencies: np.ndarray, num_states: int, seed: int = 0
    ) -> "HiddenMarkovModel":
        """Initialize a model whose emission probabilities are random perturbations of the given symbol frequencies."""
        emission = frequencies[:, None] * np.random.default_rng(seed).lognormal(
            size=(len(frequencies), num_states)
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            emission / emission.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each concatenated sequence, marginalized over all state paths."""
        sequence_idx, order, step_offsets = _to_time_major(lengths)
        _, scales = self._forward(symbols[order], step_offsets)
        return np.bincount(sequence_idx, np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the expected counts (E-step), stacked as the rows of `emission`, `transition` and `initial`."""
        _, order, step_offsets = _to_time_major(lengths)
        symbols = symbols[order]
        beliefs, _ = self._forward(symbols, step_offsets)
        transition_weights = np.zeros_like(self.transition)
        # The backward pass converts the filtered beliefs into smoothed posteriors in place.
        for prev_start, start, stop in reversed(
            [*zip(step_offsets, step_offsets[1:], step_offsets[2:])]
        ):
            prev_beliefs = beliefs[prev_start : prev_start + stop - start]
            smoothing_ratio = beliefs[start:stop] / (prev_beliefs @ self.transition)
            transition_weights += prev_beliefs.T @ smoothing_ratio
            prev_beliefs *= smoothing_ratio @ self.transition.T
        emission_counts = np.stack(
            [
                np.bincount(symbols, posterior, len(self.emission))
                for posterior in beliefs.T
            ],
            axis=1,
        )
        return np.vstack(
            [
                emission_counts,
                transition_weights * self.transition,
                beliefs[: len(lengths)].sum(axis=0),
            ]
        )

    def improved(
        self, sequences: DataFrame, pseudo_counts: np.ndarray, piece_length: int
    ) -> "HiddenMarkovModel":
        """Run one Baum-Welch iteration over a binary column of non-empty sequences and return the updated model.

        Long sequences are split into consecutive chunks of `piece_length` to keep the computation well vectorized.
        Each symbol's pseudo-count is distributed across the states by occupancy, so no probability is ever 0.
        """
        num_symbols, num_states = self.emission.shape
        state_cols = [f"state_{state}" for state in range(num_states)]

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((num_symbols + num_states + 1, num_states))
            for (block,) in itertools.chain.from_iterable(
                split_into_blocks(batch.columns, 2**20) for batch in batches
            ):
                totals += self.expected_counts(
                    *_chunk_sequences(block.to_pylist(), piece_length)
                )
            nonzero_rows = np.flatnonzero(totals.any(axis=1))
            yield pa.record_batch(
                [nonzero_rows, *np.ascontiguousarray(totals[nonzero_rows].T)],
                ["row", *state_cols],
            )

        partial_counts = sequences.mapInArrow(
            count_partition,
            ", ".join(["row long", *(f"{name} double" for name in state_cols)]),
        )
        row_idx, *sums = (
            partial_counts.groupBy("row").agg(*map(F.sum, state_cols)).toArrow().columns
        )
        counts = np.zeros((num_symbols + num_states + 1, num_states))
        counts[row_idx.to_numpy()] = np.stack(
            [column.to_numpy() for column in sums], axis=1
        )

        occupancy = counts[:num_symbols].sum(axis=0) + 1
        emission = counts[:num_symbols] + np.outer(
            pseudo_counts, occupancy / occupancy.sum()
        )
        state_probs = counts[num_symbols:] + 1 / num_states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        return HiddenMarkovModel(
            state_probs[-1], state_probs[:-1], emission / emission.sum(axis=0)
        )

    def _forward(
        self, symbols: np.ndarray, step_offsets: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state distribution after each symbol, and its probability given the preceding symbols.

        Each distribution is normalized to sum to 1, which prevents underflow at any sequence length.
        """
        beliefs = self.emission.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        prior = self.initial[None]
        ones = np.ones((len(self.initial), 1))
        for start, stop in itertools.pairwise(step_offsets):
            belief = beliefs[start:stop]
            belief *= prior[: stop - start]
            belief /= np.dot(belief, ones, out=scales[start:stop])
            prior = np.dot(belief, self.transition)
        return beliefs, scales[:, 0]


def _to_time_major(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Compute the time-major order of the symbols, with longer sequences first within each time step.

    Returns each symbol's sequence index and original index, and the offsets that delimit the time steps.
    """
    step_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step, rank = expand_groups(step_sizes)
    sequence_idx = np.argsort(-lengths, kind="stable")[rank]
    return (
        sequence_idx,
        sizes_to_offsets(lengths)[sequence_idx] + step,
        sizes_to_offsets(step_sizes).tolist(),
    )


def _chunk_sequences(
    sequences: list[bytes], piece_length: int
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, sequences), np.int64) // SYMBOL_DTYPE.itemsize
    sequence_idx, chunk_idx = expand_groups(-(-lengths // piece_length))
    symbols = np.frombuffer(b"".join(sequences), SYMBOL_DTYPE).astype(np.int64)
    return symbols, np.minimum(
        lengths[sequence_idx] - chunk_idx * piece_length, piece_length
    )
