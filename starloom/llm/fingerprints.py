"""Subtractable document fingerprints based on invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each paragraph digest is added to one cell in each of a sketch's three rows. Subtracting the sketches of two
versions cancels their shared paragraphs, regardless of document length. A pure cell (one holding a single digest)
can be decoded, and removing its digest from the other cells makes more cells pure ("peeling"). If the difference
exceeds the sketch capacity, both sketches are rebuilt at twice the width.

A paragraph is a non-empty line, compared without normalization. Each occurrence of a repeated paragraph counts,
and order is ignored. All operations are row-wise and need no shuffle.
"""

import base64
import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    expand_groups,
    mix64,
    find_runs,
)
from starloom.llm.blocks import with_kernel_columns
from starloom.llm.words import Splitter

# Cells per row. Three rows of 16 can decode up to 25 differing paragraphs with high probability.
SKETCH_WIDTH = 16

_SKETCH_DEPTH = 3
_CELL_DTYPE = np.dtype([("digest", "<u8"), ("check", "<u4"), ("count", "<i4")])
_DIFF_SCHEMA = "removed array<long>, added array<long>, likeness double"

_split_paragraphs = Splitter(b"\r\n")


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Add the column `name`, containing a fixed-size, Base64-encoded sketch of the full text.

    Identical texts have identical fingerprints. Null and empty texts get the fingerprint of an empty sketch.
    """
    return with_kernel_columns(
        docs, functools.partial(_compute_fingerprints, width), f"{name} string", text
    )


def with_paragraph_digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `digests`, one per paragraph in document order, for mapping the digests in a diff back to paragraphs."""
    return with_kernel_columns(docs, _compute_digest_lists, "digests array<long>", text)


def compare_fingerprints(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Compare two columns of stored fingerprints of the same width, without reading the source texts.

    Adds `removed` and `added`, the sorted digests of the paragraphs unique to each version, and `likeness`, the
    Jaccard similarity of their paragraphs (1 if both are empty). A null fingerprint is treated as an empty sketch.
    All three columns are null if the difference is too large to decode at that width.
    """
    return with_kernel_columns(
        pairs, _compare_stored_fingerprints, _DIFF_SCHEMA, old, new
    )


def compare_versions(
    df: DataFrame, original: str, *versions: str, width: int = SKETCH_WIDTH
) -> DataFrame:
    """Compare a text column with its versions like `compare_fingerprints`, doubling the width until the diff decodes.

    Adds the original's `fingerprint` and a `<version>_change` struct for each version. The struct holds the version's
    `fingerprint`, the comparison results (never null), and the `sketch_width` at which decoding succeeded.
    """
    change_type = StructType.fromDDL(
        f"fingerprint string, {_DIFF_SCHEMA}, sketch_width int"
    )
    schema = ", ".join(
        [
            "fingerprint string",
            *(f"`{name}_change` {change_type.simpleString()}" for name in versions),
        ]
    )
    return with_kernel_columns(
        df,
        functools.partial(_compare_texts, width, change_type.names),
        schema,
        original,
        *versions,
    )


class _Entries(NamedTuple):
    """Parallel arrays of sketch index, digest and sign (1 for an insertion, -1 for a deletion)."""

    sketch: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    def where(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*(column[selector] for column in self))

    def of_sketches(self, sketch_indices: np.ndarray) -> "_Entries":
        """Select the entries of the given sketches, reindexed by position in `sketch_indices`, which must be sorted."""
        selected = self.where(np.isin(self.sketch, sketch_indices))
        return selected._replace(
            sketch=np.searchsorted(sketch_indices, selected.sketch)
        )


def _digests(texts: pa.Array) -> _Entries:
    """Hash each paragraph with its occurrence number within the text, since duplicate digests cannot be peeled."""
    paragraphs = _split_paragraphs(texts)
    hashes, (text_idx, _) = paragraphs.hashes(), expand_groups(paragraphs.counts)
    order = np.lexsort((hashes, text_idx))
    occurrence = np.empty_like(order)
    occurrence[order] = expand_groups(find_runs(text_idx[order], hashes[order])[1])[1]
    return _Entries(
        text_idx, mix64(hashes, occurrence), np.ones(len(text_idx), np.int32)
    )


def _build_sketches(entries: _Entries, num_sketches: int, width: int) -> np.ndarray:
    cells = np.zeros((num_sketches, _SKETCH_DEPTH * width), _CELL_DTYPE)
    _insert_entries(cells, entries)
    return cells


def _insert_entries(cells: np.ndarray, entries: _Entries) -> np.ndarray:
    """Add entries to their sketches in place and return the flat indices of the updated cells. Sums wrap on overflow."""
    width = cells.shape[1] // _SKETCH_DEPTH
    columns = [
        row * width + (mix64(entries.digest, row) % width).astype(np.int64)
        for row in range(_SKETCH_DEPTH)
    ]
    positions = np.concatenate(
        [entries.sketch * cells.shape[1] + column for column in columns]
    )
    for field, values in (
        ("digest", entries.digest),
        ("check", _checksum(entries.digest)),
        ("count", 1),
    ):
        signed_values = values * entries.sign.astype(_CELL_DTYPE[field])
        np.add.at(
            cells.reshape(-1)[field], positions, np.tile(signed_values, _SKETCH_DEPTH)
        )
    return positions


def _checksum(digests: np.ndarray) -> np.ndarray:
    return mix64(digests, _SKETCH_DEPTH).astype(np.uint32)


def _peel_difference(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, _Entries]:
    """Subtract `old` from `new` and peel the result. Return a mask of the fully decoded sketches and their entries."""
    cells = new.copy()
    for field in _CELL_DTYPE.names:
        cells[field] -= old[field]
    changed_idx = np.flatnonzero(cells["count"])
    peeled = []
    # Each iteration permanently empties a cell unless a checksum collides. The bound ensures termination either way.
    for _ in range(cells.shape[1]):
        candidates = cells.reshape(-1)[changed_idx]
        digest = candidates["digest"] * candidates["count"].astype(np.uint64)
        is_pure = (np.abs(candidates["count"]) == 1) & (
            candidates["check"] * candidates["count"].astype(np.uint32)
            == _checksum(digest)
        )
        pure_entries = _sort_entries(
            _Entries(changed_idx // cells.shape[1], digest, candidates["count"]).where(
                is_pure
            )
        )
        peeled.append(
            pure_entries := pure_entries.where(
                run_start_mask(pure_entries.sketch, pure_entries.digest)
            )
        )
        changed_idx = _insert_entries(
            cells, pure_entries._replace(sign=-pure_entries.sign)
        )
        if not len(changed_idx):
            break
    is_decoded = ~cells.view(np.uint64).any(axis=1)
    entries = _joined(peeled)
    return is_decoded, entries.where(is_decoded[entries.sketch])


def _sort_entries(entries: _Entries) -> _Entries:
    return entries.where(np.lexsort((entries.digest.view(np.int64), entries.sketch)))


def _joined(parts: list[_Entries]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _build_diff_columns(entries: _Entries, old: np.ndarray) -> list[pa.Array]:
    """Build the diff columns from peeled entries. The original paragraph counts are read from the `old` sketches."""
    entries = _sort_entries(entries)
    num_rows = len(old)
    removed = entries.where(entries.sign < 0)
    added = entries.where(entries.sign > 0)
    old_size = old["count"].sum(axis=1) // _SKETCH_DEPTH
    intersection_size = old_size - np.bincount(removed.sketch, minlength=num_rows)
    union_size = old_size + np.bincount(added.sketch, minlength=num_rows)
    digest_lists = [
        to_list_array(part.digest.view(np.int64), part.sketch, num_rows)
        for part in (removed, added)
    ]
    return [
        *digest_lists,
        pa.array(
            np.where(union_size > 0, intersection_size / np.maximum(union_size, 1), 1.0)
        ),
    ]


def _compute_digest_lists(texts: pa.Array) -> list[pa.Array]:
    entries = _digests(texts)
    return [to_list_array(entries.digest.view(np.int64), entries.sketch, len(texts))]


def _compute_fingerprints(width: int, texts: pa.Array) -> list[pa.Array]:
    return [_encode_sketches(_build_sketches(_digests(texts), len(texts), width))]


def _encode_sketches(sketches: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(sketch.tobytes()) for sketch in sketches], pa.string()
    )


def _compare_stored_fingerprints(old: pa.Array, new: pa.Array) -> list[pa.Array]:
    raw_sketches = [
        base64.b64decode(encoded or "")
        for encoded in (*old.to_pylist(), *new.to_pylist())
    ]
    num_bytes = max(_SKETCH_DEPTH * _CELL_DTYPE.itemsize, *map(len, raw_sketches))
    if num_bytes % (_SKETCH_DEPTH * _CELL_DTYPE.itemsize) or {
        *map(len, raw_sketches)
    } - {0, num_bytes}:
        raise ValueError("only fingerprints of one width can be compared")
    cells = np.frombuffer(
        b"".join(sketch or bytes(num_bytes) for sketch in raw_sketches), _CELL_DTYPE
    )
    old_sketches, new_sketches = cells.reshape(2, len(old), -1)
    is_decoded, entries = _peel_difference(old_sketches, new_sketches)
    row_idx = pa.array(np.arange(len(old)), mask=~is_decoded)
    return [
        column.take(row_idx) for column in _build_diff_columns(entries, old_sketches)
    ]


def _compare_texts(
    width: int, names: list[str], original: pa.Array, *versions: pa.Array
) -> list[pa.Array]:
    old_digests = _digests(original)
    num_rows = len(original)
    old = _build_sketches(old_digests, num_rows, width)
    results = []
    for new_digests in map(_digests, versions):
        new = _build_sketches(new_digests, num_rows, width)
        is_decoded, entries = _peel_difference(old, new)
        widths, pending, peeled = (
            np.full(num_rows, width),
            np.flatnonzero(~is_decoded),
            [entries],
        )
        while len(pending):
            widths[pending] *= 2
            retry_width = int(widths[pending[0]])
            sketch_pair = (
                _build_sketches(digests.of_sketches(pending), len(pending), retry_width)
                for digests in (old_digests, new_digests)
            )
            is_decoded, entries = _peel_difference(*sketch_pair)
            peeled.append(entries._replace(sketch=pending[entries.sketch]))
            pending = pending[~is_decoded]
        results.append(
            pa.StructArray.from_arrays(
                [
                    _encode_sketches(new),
                    *_build_diff_columns(_joined(peeled), old),
                    widths,
                ],
                names,
            )
        )
    return [_encode_sketches(old), *results]
