"""Score texts by their probability under a hidden Markov language model.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The most frequent tokens each
get their own HMM symbol. All others map to one out-of-vocabulary (OOV) symbol, whose probability is split among them
in proportion to their add-one counts, with a single count for all unseen tokens. The model is therefore a
distribution over the same outcomes as an add-one unigram model, and is identical to it when there is only one state.

All training tokens are counted exactly, in a table that grows with the corpus. Tasks receive the counts of a bounded
number of the most frequent tokens. The rest are looked up with a join, so frequent training tokens cannot skew it.
"""

import functools
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    log10,
    monotonically_increasing_id,
)

from starloom.llm.arrays import to_list_array, sizes_to_offsets
from starloom.llm.blocks import with_kernel_columns, flat_map_blocks
from starloom.llm.hmm import MAX_SYMBOLS, SYMBOL_DTYPE, HiddenMarkovModel
from starloom.llm.words import split_lowercase_words
from starloom.runtime.scratch import materialize, release

_BLOCK_BYTES = 2**22
_OOV_SYMBOL = 0


@dataclass(frozen=True)
class Vocabulary:
    """Frequent `tokens` and their `counts`, most frequent first. The first `own_symbols` map to symbols 1, 2, …"""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int

    def ranks(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's one-based frequency rank, or 0 if it is not in the vocabulary."""
        return pc.index_in(tokens, value_set=self.tokens).fill_null(-1).to_numpy() + 1

    def symbols(self, ranks: np.ndarray) -> np.ndarray:
        return np.where(ranks <= self.own_symbols, ranks, _OOV_SYMBOL)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare_counts` holds the `token` and `count` of each training token not in `vocabulary`."""

    hmm: HiddenMarkovModel
    vocabulary: Vocabulary
    rare_counts: DataFrame
    total_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    passes: int = 5,
    symbols: int = 2**15,
    frequent_tokens: int = 2**17,
    chunk_length: int = 256,
) -> LanguageModel:
    """Count all tokens and train an HMM with `states` hidden states for `passes` Baum-Welch iterations.

    `symbols` and `frequent_tokens` limit the data sent to each task without discarding any tokens. A null or empty
    text consists of only the end token, and duplicate rows are all counted. A model trained on an empty DataFrame
    assigns probability 1 to every text.
    """
    if not 1 <= symbols <= MAX_SYMBOLS:
        raise ValueError(f"a model has 1 to {MAX_SYMBOLS} symbols")
    texts = docs.select("text")
    partial_counts = flat_map_blocks(
        texts, _count_tokens, "token binary, count long", 2 * _BLOCK_BYTES
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    histogram = sorted(
        counts.groupBy(col("count").alias("times")).count().collect(), reverse=True
    )
    cumulative_types = itertools.accumulate(n_types for _, n_types in histogram)
    max_rare_count = next(
        (
            freq
            for (freq, _), n_types in zip(histogram, cumulative_types)
            if n_types > frequent_tokens
        ),
        0,
    )
    frequent_counts = counts.where(col("count") > max_rare_count).toArrow()
    frequent_counts = frequent_counts.sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    n_token_symbols = min(symbols - 1, frequent_counts.num_rows)
    vocabulary = Vocabulary(
        frequent_counts["token"].combine_chunks(),
        frequent_counts["count"].to_numpy(),
        n_token_symbols,
    )
    n_total = sum(freq * n_types for freq, n_types in histogram)
    n_distinct = sum(n_types for _, n_types in histogram)

    symbol_counts = vocabulary.counts[:n_token_symbols]
    pseudo_counts = np.append(
        n_distinct - n_token_symbols + 1.0, np.ones(n_token_symbols)
    )
    hmm = HiddenMarkovModel.around(
        np.append(n_total - symbol_counts.sum(), symbol_counts) + pseudo_counts, states
    )
    sequences = materialize(
        flat_map_blocks(
            texts,
            functools.partial(_encode_texts, vocabulary),
            "symbols binary",
            _BLOCK_BYTES,
        )
    )
    for _ in range(passes):
        hmm = hmm.improved(sequences, pseudo_counts, chunk_length)
    release(sequences)
    return LanguageModel(
        hmm,
        vocabulary,
        counts.where(col("count") <= max_rare_count),
        n_total,
        n_distinct,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row. Return `doc_id`, no other input column, and the following:

    - `n_tokens`: the token count, including the end token, and `n_known`: how many of those were seen in training;
    - `score`: the exact log10 probability of the text, and `perplexity`: the per-token perplexity;
    - `base_score`: the log10 probability under the add-one unigram baseline.

    A null or empty text consists of only the end token. Rows are scored independently, regardless of their ids.
    """
    schema = "n_tokens long, n_known long, path_score double, shares double, weights double, rare array<binary>"
    kernel = functools.partial(_score_block, model.hmm, model.vocabulary)
    scored = with_kernel_columns(
        docs.select("doc_id", "text"), kernel, schema, "text", block_bytes=_BLOCK_BYTES
    )
    # Materialize so that the generated row ids are stable on both sides of the join.
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.rare_counts, "token")
        .groupBy("row")
    )
    rare_stats = rare_stats.agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + 1)).alias("rare_weights"),
    )
    joined = (
        scored.drop("rare")
        .join(rare_stats, "row", "left")
        .fillna(0, ["rare_known", "rare_weights"])
    )

    smoothed_total = model.total_tokens + model.distinct_tokens + 1
    joined = joined.withColumn(
        "score",
        col("path_score")
        + col("rare_weights")
        - col("shares") * _log_oov_normalizer(model),
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        expr("n_known + rare_known as n_known"),
        (
            col("weights")
            + col("rare_weights")
            - col("n_tokens") * math.log10(smoothed_total)
        ).alias("base_score"),
        "score",
        expr("power(10, -score / n_tokens) as perplexity"),
    )


def _log_oov_normalizer(model: LanguageModel) -> float:
    """Return the log10 of the summed add-one counts of all tokens that map to the OOV symbol."""
    smoothed_counts = model.vocabulary.counts[: model.vocabulary.own_symbols] + 1
    return math.log10(
        model.total_tokens + model.distinct_tokens + 1 - int(smoothed_counts.sum())
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a block's tokens and the token count per text. The end token is empty, so it cannot match a word."""
    words = split_lowercase_words(texts)
    lengths = np.insert(words.stops - words.starts, words.offsets[1:], 0)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths).astype(np.int32)),
        words.strings().buffers()[2],
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers), words.counts + 1


def _count_tokens(texts: pa.Array) -> list[pa.Array]:
    return _tokenize(texts)[0].value_counts().flatten()


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> list[list[bytes]]:
    tokens, lengths = _tokenize(texts)
    symbols = vocabulary.symbols(vocabulary.ranks(tokens)).astype(SYMBOL_DTYPE)
    return [
        [
            symbols[start:stop].tobytes()
            for start, stop in itertools.pairwise(sizes_to_offsets(lengths).tolist())
        ]
    ]


def _score_block(
    hmm: HiddenMarkovModel, vocabulary: Vocabulary, texts: pa.Array
) -> tuple:
    """Compute all score terms except the rare token counts. A token's weight is the log10 of its add-one count."""
    tokens, lengths = _tokenize(texts)
    ranks = vocabulary.ranks(tokens)
    symbols = vocabulary.symbols(ranks)
    weights = np.log10(np.append(0, vocabulary.counts) + 1)[ranks]
    sum_per_text = functools.partial(
        np.add.reduceat, indices=sizes_to_offsets(lengths)[:-1]
    )
    is_oov = symbols == _OOV_SYMBOL
    rare_idx = np.flatnonzero(ranks == 0)
    path_score = hmm.log10_likelihoods(symbols, lengths) + sum_per_text(
        weights * is_oov
    )
    rare_tokens = to_list_array(
        tokens.take(rare_idx),
        np.repeat(np.arange(len(texts)), lengths)[rare_idx],
        len(texts),
    )
    return (
        lengths,
        sum_per_text(ranks > 0),
        path_score,
        sum_per_text(is_oov),
        sum_per_text(weights),
        rare_tokens,
    )
