"""Passage-level deduplication: use recompression to remove passages that also occur in an earlier document.

1. Recompression assigns each window of words an anchor, which is the same for identical windows. Consecutive windows
   with the same anchor form a segment, and only segments are shuffled: about one row per twenty words.
2. If an anchor occurs in only one document, none of its windows are duplicates. If a segment equals the anchor's
   segment in its earliest document, the whole segment is a duplicate.
3. If an anchor's segments differ, as happens near the boundaries of duplicates, their windows are verified one by one.

Each step is an aggregation and a many-to-one join. Documents are never compared pairwise, so the cost stays linear
even if a third of them share a passage. Word sequences are compared by 64-bit hash, and only within the same anchor.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, min_by, struct

from starloom.llm.arrays import expand_groups, sizes_to_offsets, find_runs, hash_spans
from starloom.llm.blocks import with_kernel_columns, flat_map_blocks, unique_column_name
from starloom.llm.corpus import row_key
from starloom.llm.recompression import compute_window_anchors
from starloom.llm.words import SPANS_SCHEMA, Words, split_verbatim_words
from starloom.operators.lookups import skew_aware_join
from starloom.runtime.scratch import ScratchScope, materialize, release

WINDOW_WORDS = 50

_LOCATION_SCHEMA = "doc_id long, text_hash long, start int, stop int"


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim, and windows are matched against the original input.
    Each word is removed together with its trailing whitespace, and all other text is preserved. Adds `n_words`,
    `n_removed` and `removed_spans` (half-open ranges of zero-based word positions in the input).

    A null text stays null and has no words. Duplicates within a document, or between rows with the same id, are
    retained. Rows with a null id cannot be ordered relative to other rows, so they are left unchanged.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = docs.withColumn(key_col, row_key()).join(
        find_repeated_spans(docs, window).toDF(key_col, spans_col), key_col, "left"
    )
    schema = f"text string, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
    return with_kernel_columns(
        docs_with_spans, _remove_spans, schema, "text", spans_col
    ).drop(key_col, spans_col)


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the row `key` and the word `spans` to remove for each document with duplicates. Spans may overlap."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.where(col("doc_id").isNotNull()).select(row_key().alias("key"), "text")
    with ScratchScope() as scope:
        shared_segments = _find_shared_segments(texts, window)
        is_duplicate = expr("doc_id > first_id and segment = first_segment")
        candidate_spans = _group_spans_by_document(
            shared_segments.where(col("segments_differ") & ~is_duplicate), "anchor"
        )
        verified = _find_repeated_windows(
            texts.join(materialize(candidate_spans), "key"), window
        )
        return scope.keep(
            _group_spans_by_document(
                verified.union(
                    shared_segments.where(is_duplicate).select(*verified.columns)
                )
            )
        )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs in multiple documents, joined with that anchor's aggregates."""
    kernel = functools.partial(_extract_segments, window)
    segments = materialize(
        flat_map_blocks(
            texts.select("key.*", "text"),
            kernel,
            f"anchor long, segment long, {_LOCATION_SCHEMA}",
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        min_by("segment", "doc_id").alias("first_segment"),
        (F.min("segment") != F.max("segment")).alias("segments_differ"),
    )
    anchor_stats = materialize(anchor_stats.where("first_id < last_id").drop("last_id"))
    shared_segments = materialize(
        skew_aware_join(segments, anchor_stats, "anchor", "inner", skewed_like=segments)
    )
    release(segments, anchor_stats)
    return shared_segments


def _find_repeated_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return the locations of windows in the candidate `spans` that also occur in an earlier document's spans."""
    kernel = functools.partial(_extract_windows, window)
    schema = f"anchor long, words long, {_LOCATION_SCHEMA}"
    windows = materialize(
        flat_map_blocks(candidates.select("key.*", "text", "spans"), kernel, schema)
    )
    id_ranges = windows.groupBy("anchor", "words").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    first_ids = materialize(id_ranges.where("first_id < last_id").drop("last_id"))
    duplicates = skew_aware_join(
        windows, first_ids, ["anchor", "words"], "inner", skewed_like=windows
    ).where("doc_id > first_id")
    return duplicates.select("doc_id", "text_hash", "start", "stop")


def _group_spans_by_document(locations: DataFrame, *extra_cols: str) -> DataFrame:
    spans = collect_set(struct("start", "stop", *extra_cols)).alias("spans")
    return (
        locations.groupBy("doc_id", "text_hash")
        .agg(spans)
        .selectExpr("struct(doc_id, text_hash) as key", "spans")
    )


def _extract_segments(
    window: int, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
) -> tuple:
    words = split_verbatim_words(texts)
    word_hashes = words.hashes()
    text_idx, positions = expand_groups(np.maximum(words.counts - window + 1, 0))
    positions += words.offsets[text_idx]
    anchors = compute_window_anchors(word_hashes, positions, window)
    run_starts, run_lengths = find_runs(text_idx, anchors)
    starts = positions[run_starts]
    stops = positions[run_starts] + run_lengths - 1 + window
    hash_columns = (
        anchors[run_starts].view(np.int64),
        hash_spans(word_hashes, starts, stops).view(np.int64),
    )
    return *hash_columns, *_build_location_columns(
        words, doc_ids, text_hashes, starts, stops
    )


def _extract_windows(
    window: int,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    texts: pa.Array,
    spans: pa.Array,
) -> tuple:
    words = split_verbatim_words(texts)
    starts, stops = words.positions_of(spans)
    segment_idx, window_offsets = expand_groups(stops - starts - window + 1)
    starts = starts[segment_idx] + window_offsets
    anchors = spans.flatten().field("anchor").take(segment_idx)
    window_hashes = hash_spans(words.hashes(), starts, starts + window).view(np.int64)
    return (
        anchors,
        window_hashes,
        *_build_location_columns(words, doc_ids, text_hashes, starts, starts + window),
    )


def _build_location_columns(
    words: Words,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    starts: np.ndarray,
    stops: np.ndarray,
) -> tuple:
    text_idx = words.text_of(starts)
    return (
        doc_ids.take(text_idx),
        text_hashes.take(text_idx),
        starts - words.offsets[text_idx],
        stops - words.offsets[text_idx],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    words = split_verbatim_words(texts)
    starts, stops = words.merged(*words.positions_of(spans))
    text_idx = words.text_of(starts)
    text_stops = words.text_starts[1:] - 1
    removed_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], text_stops[text_idx]
    )
    retained_starts = np.sort(np.concatenate([words.text_starts[:-1], removed_stops]))
    retained_stops = np.sort(np.concatenate([words.starts[starts], text_stops]))
    data = b"".join(
        words.data[start:stop]
        for start, stop in zip(retained_starts.tolist(), retained_stops.tolist())
    )

    first_slice_idx = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)) + 1)
    byte_offsets = sizes_to_offsets(retained_stops - retained_starts)[
        first_slice_idx
    ].astype(np.int32)
    validity_bitmap = np.packbits(
        texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
    )
    cleaned_texts = pa.Array.from_buffers(
        pa.string(),
        len(texts),
        [*map(pa.py_buffer, (validity_bitmap, byte_offsets, data))],
    )
    return (
        cleaned_texts,
        words.counts,
        words.count_in(starts, stops),
        words.span_lists(starts, stops),
    )
