"""Tokenization of a block of texts into flat arrays. Separators are ASCII bytes, so texts never need decoding."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    expand_groups,
    mix64,
    sizes_to_offsets,
)

SPANS_SCHEMA = "array<struct<start: int, stop: int>>"

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts, stored as offsets into a single byte buffer.

    Word `i` is `data[starts[i]:stops[i]]`. Text `t` starts at byte `text_starts[t]` and contains the words from
    `offsets[t]` to `offsets[t + 1]`. Each text is preceded and followed by a line feed.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def strings(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        offsets_buffer = pa.py_buffer(
            sizes_to_offsets(self.stops - self.starts).astype(np.int32)
        )
        data_buffer = pa.py_buffer(np.compress(self.in_word, self.data))
        return pa.Array.from_buffers(
            pa.binary(), len(self.starts), [None, offsets_buffer, data_buffer]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over its full length, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.stops - self.starts
        hashes = mix64(
            lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _LANE_BYTES)],
            lengths,
        )
        long_idx = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lane_counts = (lengths[long_idx] - 1) // _LANE_BYTES
        group_idx, lane_idx = expand_groups(extra_lane_counts)
        word_idx = long_idx[group_idx]
        byte_offsets = (lane_idx + 1) * _LANE_BYTES
        chunks = (
            lanes[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, _LANE_BYTES)]
        )
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(
                mix64(chunks, -byte_offsets), sizes_to_offsets(extra_lane_counts)[:-1]
            )
        )
        return hashes

    def count_in(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count the words in each text that are covered by the given disjoint spans of word positions."""
        return np.bincount(
            self.text_of(starts), stops - starts, len(self.counts)
        ).astype(np.int64)

    def span_lists(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Group sorted word spans into one `SPANS_SCHEMA` list per text, relative to the text's first word."""
        text_idx = self.text_of(starts)
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[text_idx], stops - self.offsets[text_idx]],
            ["start", "stop"],
        )
        return to_list_array(spans, text_idx, len(self.counts))

    def positions_of(self, span_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Flatten per-text spans to block positions (the inverse of `span_lists`). Null lists are treated as empty."""
        text_offsets = np.repeat(
            self.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        )
        spans = span_lists.flatten()
        return (
            text_offsets + spans.field("start").to_numpy(),
            text_offsets + spans.field("stop").to_numpy(),
        )

    def merged(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping and adjacent spans within each text, and return them in sorted order."""
        order = np.argsort(starts)
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        is_new_span = (starts > np.roll(max_stops, 1)) | run_start_mask(
            self.text_of(starts)
        )
        return starts[is_new_span], max_stops[np.roll(is_new_span, -1)]


class Splitter:
    """Splits texts into maximal runs of non-separator bytes. A line feed is always a separator."""

    def __init__(self, separators: Iterable[int], lower_ascii: bool = False) -> None:
        separators = {*separators, *b"\n"}
        self._in_word = bytes(byte not in separators for byte in range(256))
        self._lower_ascii = lower_ascii

    def __call__(self, texts: pa.Array) -> Words:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        text_starts = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1) + 1
        data = b"\n".join([b"", *encoded, b"\n" * _LANE_BYTES])
        data = data.lower() if self._lower_ascii else data
        in_word = np.frombuffer(data.translate(self._in_word), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        stops = boundaries[1::2] + 1
        offsets = np.searchsorted(starts, text_starts)
        return Words(
            np.frombuffer(data, np.uint8), in_word, starts, stops, offsets, text_starts
        )


ASCII_WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

split_verbatim_words = Splitter(ASCII_WHITESPACE)
split_lowercase_words = Splitter(ASCII_WHITESPACE, lower_ascii=True)
split_alphanumeric_words = Splitter(ASCII_NON_ALPHANUMERIC, lower_ascii=True)
