"""Detect benchmark contamination in a training corpus, using one suffix array per corpus shard.

Each task splits its documents into shards, builds a suffix array for each, and binary-searches it for every suffix
of the benchmark. The corpus is never shuffled, so hot sources and duplicates cause no skew. The benchmark is sent to
the tasks in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. They are compared
exactly, not by hash.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, struct, xxhash64

from starloom.llm.arrays import expand_groups
from starloom.llm.blocks import with_kernel_columns, flat_map_blocks, unique_column_name
from starloom.llm.suffix_array import SEPARATOR_SYMBOL, SuffixArray
from starloom.llm.words import SPANS_SCHEMA, Words, split_alphanumeric_words
from starloom.operators.lookups import first_per_key
from starloom.operators.ordered import with_sliced_window_results, sum_before
from starloom.runtime.scratch import materialize, release

WINDOW_WORDS = 10
BENCHMARK_BLOCK_BYTES = 2**23

_SHARD_BYTES = 2**22
_ITEM_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Mark the spans where a document matches `window` consecutive words of a benchmark item (`item_id`, `text`).

    Items shorter than `window` must match in full, and items without words never match. Adds these columns:

    - `n_words` and `n_hit`: the total number of words, and the number covered by a match;
    - `hit_spans`: the matched words, as half-open ranges of zero-based word positions;
    - `item_ids`: the distinct ids of the matched items, as sorted strings. An item with a null id still marks
      words, but isn't listed;
    - `longest_match`: the length in words of the longest verbatim match that contains a full window, or 0.

    Null and empty texts have no words. Duplicate rows get identical results, and an empty benchmark marks nothing.
    """
    output_ddl = f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids array<string>, longest_match long"
    empty_hits = {
        "hit_spans": array().cast(SPANS_SCHEMA),
        "item_ids": array().cast("array<string>"),
    }
    marked_df = docs.withColumns({**empty_hits, "longest_match": lit(0)})
    materialized_dfs = []
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            marked_df = materialize(marked_df)
            release(*materialized_dfs)
            materialized_dfs = [marked_df]
        kernel = functools.partial(_mark_shard_contamination, block, window)
        marked_df = with_kernel_columns(
            marked_df,
            kernel,
            output_ddl,
            "text",
            *empty_hits,
            "longest_match",
            block_bytes=_SHARD_BYTES,
        )
    return marked_df


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    row_col = unique_column_name(docs, "row")
    marked_df = find_contamination(
        docs.select(struct("*").alias(row_col), "text"), benchmark, window
    )
    return marked_df.where("n_hit = 0").select(f"{row_col}.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 1,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """For every suffix of a benchmark item, find its longest prefix that occurs verbatim in any document.

    Returns the start of the suffix as `item_id` (a string) and `item_word`, the match length `n_words`, and the
    match location `doc_id`, `doc_word`. Ties are broken by the earliest location, with null ids first.
    Suffixes that match fewer than `min_words` words are omitted.
    """
    output_ddl = "item_id string, item_word int, n_words int, doc_id long, doc_word int"
    texts = docs.select(col("doc_id").cast("long"), "text")
    block_matches = []
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        shard_matches = flat_map_blocks(
            texts,
            functools.partial(_find_longest_in_shard, block, min_words),
            output_ddl,
            _SHARD_BYTES,
        )
        block_matches.append(materialize(_best_match_per_suffix(shard_matches)))
    return _best_match_per_suffix(functools.reduce(DataFrame.union, block_matches))


def _best_match_per_suffix(matches: DataFrame) -> DataFrame:
    return first_per_key(
        matches, ["item_id", "item_word"], [-col("n_words"), "doc_id", "doc_word"]
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """Items encoded as one `symbols` array, with a separator after each item. Symbol `n` is `vocabulary[n - 1]`."""

    item_ids: pa.Array
    item_words: np.ndarray
    vocabulary: pa.Array
    symbols: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> "_BenchmarkBlock":
        words = split_alphanumeric_words(items["text"].combine_chunks())
        vocabulary = words.strings().unique()
        return cls(
            items["item_id"].combine_chunks(),
            words.counts,
            vocabulary,
            _encode_words(words, vocabulary),
        )

    def window_lengths(self, window: int) -> np.ndarray:
        """Return the length of the window starting at each symbol, or 0 where no window starts."""
        item_idx, word_idx = expand_groups(self.item_words + 1)
        length = np.minimum(self.item_words, window)[item_idx]
        return np.where(word_idx + length <= self.item_words[item_idx], length, 0)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the distinct items in one or more blocks, each smaller than `block_bytes` plus one item."""
    items = (
        benchmark.where("text is not null")
        .select(col("item_id").cast("string"), "text")
        .distinct()
    )
    item_bytes = octet_length("text") + _ITEM_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield _BenchmarkBlock.of(items.toArrow())
        return
    hashed_items = items.withColumn("text_hash", xxhash64("text"))
    items_with_offsets = materialize(
        with_sliced_window_results(
            hashed_items, [], ["item_id", "text_hash"], offset=sum_before(item_bytes)
        )
    )
    for start in range(0, total_bytes, block_bytes):
        block = items_with_offsets.where(
            col("offset").between(start, start + block_bytes - 1)
        ).toArrow()
        if block.num_rows:
            yield _BenchmarkBlock.of(block)


def _encode_words(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as symbols. Text ends and out-of-vocabulary words become separators, as no match can cross them."""
    symbols = (
        pc.index_in(words.strings(), value_set=vocabulary)
        .fill_null(SEPARATOR_SYMBOL - 1)
        .to_numpy()
        + 1
    )
    return np.insert(symbols, words.offsets[1:], SEPARATOR_SYMBOL)


def _build_shard_index(
    block: _BenchmarkBlock, words: Words
) -> tuple[SuffixArray, np.ndarray, np.ndarray]:
    """Return a shard's suffix array, plus the text index and word position at which each sorted suffix starts."""
    suffix_array = SuffixArray(_encode_words(words, block.vocabulary))
    text_idx = np.repeat(np.arange(len(words.counts)), words.counts + 1)[
        suffix_array.order
    ]
    return suffix_array, text_idx, suffix_array.order - text_idx


def _mark_shard_contamination(
    block: _BenchmarkBlock,
    window: int,
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
    longest: pa.Array,
) -> tuple:
    """Merge the hits for one benchmark block with those accumulated from earlier blocks."""
    words = split_alphanumeric_words(texts)
    suffix_array, text_idx, positions = _build_shard_index(block, words)
    window_lengths, (symbol_to_item, _) = block.window_lengths(window), expand_groups(
        block.item_words + 1
    )
    match_lengths = np.zeros(len(positions), np.int64)
    item_id_sets = [set(ids) for ids in item_ids.to_pylist()]
    for length, patterns, low, high in suffix_array.search(block.symbols):
        required_lengths = window_lengths[patterns]
        covers_window = (required_lengths > 0) & (required_lengths <= length)
        _, suffixes = _expand_suffix_ranges(
            *np.unique([low[covers_window], high[covers_window]], axis=1)
        )
        match_lengths[suffixes] = length
        item_idx, *bounds = np.unique(
            np.stack([symbol_to_item[patterns], low, high])[
                :, required_lengths == length
            ],
            axis=1,
        )
        interval_idx, suffixes = _expand_suffix_ranges(*bounds)
        hit_texts, hit_items = np.unique(
            [text_idx[suffixes], item_idx[interval_idx]], axis=1
        )
        for hit_text, item_id in zip(
            hit_texts, block.item_ids.take(hit_items).to_pylist()
        ):
            item_id_sets[hit_text].add(item_id)

    hits = np.flatnonzero(match_lengths)
    longest = longest.to_numpy().astype(np.int64)
    np.maximum.at(longest, text_idx[hits], match_lengths[hits])
    new_spans = (positions[hits], positions[hits] + match_lengths[hits])
    starts, stops = words.merged(
        *np.concatenate([words.positions_of(spans), new_spans], axis=1)
    )
    sorted_item_ids = [sorted(ids - {None}) for ids in item_id_sets]
    return (
        words.counts,
        words.count_in(starts, stops),
        words.span_lists(starts, stops),
        sorted_item_ids,
        longest,
    )


def _expand_suffix_ranges(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    interval_idx, offsets = expand_groups(high - low)
    return interval_idx, low[interval_idx] + offsets


def _find_longest_in_shard(
    block: _BenchmarkBlock, min_words: int, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    sort_order = pc.sort_indices(doc_ids, null_placement="at_start")
    words = split_alphanumeric_words(texts.take(sort_order))
    suffix_array, _, positions = _build_shard_index(block, words)
    lengths = np.zeros(len(block.symbols), np.int64)
    bounds = np.zeros((len(block.symbols), 2), np.int64)
    for length, patterns, low, high in suffix_array.search(block.symbols):
        lengths[patterns], bounds[patterns] = length, np.stack([low, high], axis=1)
    match_idx = np.flatnonzero(lengths >= max(min_words, 1))
    intervals, interval_idx = np.unique(bounds[match_idx], axis=0, return_inverse=True)
    first_positions = np.minimum.reduceat(np.append(positions, 0), intervals.ravel())[
        ::2
    ][interval_idx]
    text_idx, (item_idx, item_word) = words.text_of(first_positions), expand_groups(
        block.item_words + 1
    )
    doc_location = (
        doc_ids.take(sort_order).take(text_idx),
        first_positions - words.offsets[text_idx],
    )
    return (
        block.item_ids.take(item_idx[match_idx]),
        item_word[match_idx],
        lengths[match_idx],
        *doc_location,
    )
