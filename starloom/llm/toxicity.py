"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

Each distinct word in a block of texts is matched against the lexicon trie using a Levenshtein automaton. A hit's
base weight is the probability that this variant of the term is abusive. The weight is then adjusted for context:
lowered for quoted or reported speech, and raised for direct address. A logistic function maps each text's total
weight to its score.

Words are runs of letters and digits. Matching is case-insensitive, and leetspeak digits are normalized to letters.
"""

import functools
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expm1,
    expr,
    get,
    greatest,
    length,
    lit,
    log1p,
    map_from_entries,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from starloom.llm.arrays import to_list_array, run_start_mask, expand_groups, hash_spans
from starloom.llm.blocks import with_kernel_columns, flat_map_blocks, unique_column_name
from starloom.llm.corpus import sample_labelled_docs
from starloom.llm.fuzzy import MAX_TERM_LENGTH, PREFIX_LENGTH, TermTrie
from starloom.llm.words import Words, split_alphanumeric_words
from starloom.runtime.scratch import ScratchScope, materialize

TOXICITY_THRESHOLD = 0.7
MAX_EXAMPLES = 50_000

# Prior probability that a match of each type is abusive, used unless the labels provide a better estimate.
MATCH_TYPE_WEIGHTS = {
    "exact": 1.0,
    "one edit": 0.8,
    "two edits": 0.5,
    "edited start": 0.4,
}

# Normalization rules for typographic quotes, other non-ASCII punctuation and spaces, and leetspeak digits.
_QUOTATION_MARKS = "[“”„«»]"
_OTHER_PUNCTUATION = r"[\x{A0}¡¿\x{2000}-\x{206F}]"
_LOOKALIKE_DIGITS = bytes.maketrans(b"013457", b"oieast")

_BLOCK_BYTES = 2**22
_CANDIDATES_PER_PASS = 2**18
_HITS_SCHEMA = (
    "array<struct<position: int, word: string, weight: double, quoted: boolean>>"
)

# An example is a duplicate if this fraction of its bottom-k sketch (its smallest shingle hashes) occurs in others.
_DUPLICATE_OVERLAP_THRESHOLD = 0.8
_SHINGLE_WORDS = 5
_SKETCH_SHINGLES = 64

# Fewer than 1 in 10,000 words reach this log-likelihood ratio by chance.
_HIGH_SIGNIFICANCE_THRESHOLD = 8.0


@dataclass(frozen=True)
class Lexicon:
    """Lowercase `terms` with a weight in [0, 1] per match type in `MATCH_TYPE_WEIGHTS`, plus overrides in `words`."""

    terms: Mapping[str, Sequence[float]]
    words: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def of(cls, terms: Collection[str], harmless: Collection[str] = ()) -> "Lexicon":
        """Build a lexicon from a list of terms and an allowlist of harmless words that resemble them."""
        terms, harmless = (
            _normalize_words(pa.array(list(words), pa.binary()))
            for words in (terms, harmless)
        )
        return cls(
            dict.fromkeys(terms, tuple(MATCH_TYPE_WEIGHTS.values())),
            dict.fromkeys(harmless, 0.0),
        )


@dataclass(frozen=True)
class ContextWeights:
    """Weight multipliers for hits that are `quoted` or within `window` words of a reporting or addressing word.

    A hit is quoted if it is between quotation marks on a single line, or on a line that starts with `>`. The
    `addressed` multiplier does not apply to quoted hits.
    """

    window: int = 6
    quoted: float = 0.25
    reported: float = 0.5
    addressed: float = 2.0
    reporting_words: Collection[str] = (
        "said",
        "says",
        "wrote",
        "called",
        "quote",
        "quoted",
        "word",
        "term",
        "slur",
    )
    addressing_words: Collection[str] = ("you", "your", "yourself")


@dataclass(frozen=True)
class ToxicityModel:
    """Scoring parameters. `curve` holds the logistic coefficients for the intercept, log evidence and log length."""

    lexicon: Lexicon
    context: ContextWeights = ContextWeights()
    curve: Sequence[float] = (1.5, 3.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1], computed from the full text alone and without a shuffle.

    Also adds `n_words`, `hits` (each with its zero-based word `position`, `word`, context-adjusted `weight` and
    `quoted` flag) and `evidence`, the sum of the hit weights. Consecutive repeats of a word count as one hit. Null
    and empty texts have no words and score like any short text without hits.
    """
    kernel = functools.partial(_score_block, model, TermTrie(list(model.lexicon.terms)))
    schema = f"score double, n_words long, evidence double, hits {_HITS_SCHEMA}"
    return with_kernel_columns(docs, kernel, schema, "text", block_bytes=_BLOCK_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
    row_col = unique_column_name(docs, "row")
    scored = score_toxicity(docs.select(struct("*").alias(row_col), "text"), model)
    return scored.where(col("score") < threshold).select(f"{row_col}.*")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 2_000,
    max_words: int = 100_000,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Learn a lexicon and logistic coefficients from the full texts of at most `max_examples` labelled documents.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). A word becomes a term if, together with its misspellings,
    it is significantly overrepresented in toxic texts. The labels also determine each term's weight per match type,
    and which similar words are harmless. `max_terms` and `max_words` limit the size of the model, which is sent to
    every task. The lexicon is never truncated: exceeding either limit raises a `ValueError`.

    Exact and near duplicates count as one example. Null ids and labels are ignored, and an id or text with
    conflicting labels is treated as toxic. If either class has no examples, the lexicon is empty and no text is
    classified as toxic.
    """
    with ScratchScope():
        sample = sample_labelled_docs(
            docs.select("doc_id", "text"), labels, "toxic", max_examples
        )
        examples = _deduplicate_examples(
            sample.select("text", col("toxic").cast("boolean"))
        )
        model = ToxicityModel(
            _learn_lexicon(_count_words_by_label(examples), max_terms, max_words),
            context,
        )
        if not model.lexicon.terms:
            return model
        # Bucket the features so that the size of the collected result doesn't depend on the number of examples.
        buckets = [expm1(F.round(log1p(name), 1)) for name in ("evidence", "n_words")]
        histogram = (
            score_toxicity(examples, model)
            .groupBy(*buckets, col("toxic").cast("int"))
            .count()
            .collect()
        )
    return replace(
        model,
        curve=_fit_logistic_regression(
            model.curve, *np.array(sorted(histogram), float).T
        ),
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove exact and near duplicates. Within a label, each shingle is assigned to the text with the lowest key."""
    distinct = materialize(examples.groupBy("text").agg(F.max("toxic").alias("toxic")))
    keyed = distinct.withColumn("key", xxhash64("text", "toxic"))
    sketches = flat_map_blocks(
        keyed,
        _build_shingle_sketches,
        "shingle long, toxic boolean, key long, size int",
    )
    owners = sketches.groupBy("shingle", "toxic").agg(
        F.min("key").alias("key"), min_by("size", "key").alias("size")
    )
    retained_keys = (
        owners.groupBy("key", "size")
        .count()
        .where(f"size - count < {_DUPLICATE_OVERLAP_THRESHOLD} * size")
    )
    return materialize(
        keyed.join(broadcast(retained_keys), "key", "semi").select("text", "toxic")
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Return each `word` with its document frequencies (`clean`, `all_toxic`) and independent `toxic` occurrences.

    A passage shared by toxic texts would make all of its words look toxic. Such a passage also repeats each word's
    context, so occurrences are deduplicated first by the preceding words and then by the following words.
    """
    clean_counts = flat_map_blocks(
        examples.where("not toxic").select("text"),
        _count_document_frequencies,
        "word string, clean long",
        _BLOCK_BYTES,
    )
    schema = "word string, text_hash long, before long, after long"
    occurrences = flat_map_blocks(
        examples.where("toxic").select("text"), _find_first_occurrences, schema
    ).groupBy("word", "before")
    occurrences = occurrences.agg(
        min_by("after", "text_hash").alias("after"), count("*").alias("texts")
    )
    toxic_counts = occurrences.groupBy("word").agg(
        count_distinct("after").alias("toxic"), F.sum("texts").alias("all_toxic")
    )
    combined = clean_counts.unionByName(toxic_counts, allowMissingColumns=True).where(
        length("word") <= MAX_TERM_LENGTH
    )
    sums = [
        coalesce(F.sum(name), lit(0.0)).alias(name)
        for name in ("toxic", "clean", "all_toxic")
    ]
    return materialize(combined.groupBy("word").agg(*sums))


def _learn_lexicon(counts: DataFrame, max_terms: int, max_words: int) -> Lexicon:
    toxic_total, clean_total, num_recurring = counts.selectExpr(
        "sum(all_toxic)", "sum(clean)", "count_if(toxic + clean > 1)"
    ).first()
    if not toxic_total or not clean_total:
        return Lexicon({})
    base_rate = toxic_total / (toxic_total + clean_total)
    llr_per_occurrence = math.log(0.9 / base_rate + 0.1)
    # Fewer labels mean fewer comparisons, so the threshold can be lower, but a single occurrence must never pass it.
    min_significance = max(
        min(math.log1p(num_recurring), _HIGH_SIGNIFICANCE_THRESHOLD),
        1.5 * llr_per_occurrence,
    )

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        """Return the log-likelihood ratio of 90% of occurrences being abusive versus none."""
        return toxic * llr_per_occurrence + clean * math.log(0.1)

    def estimate_abuse_rate(toxic: Column, total: Column, prior: Column) -> Column:
        """Estimate the abusive fraction from the excess over the base rate, with `prior` as one pseudo-observation."""
        return greatest(
            ((toxic - base_rate * total) / (1 - base_rate) + prior) / (total + 1),
            lit(0.0),
        )

    word_llr = log_likelihood_ratio(col("toxic"), col("clean"))
    total = expr("toxic + clean")
    prior = get(lit(list(MATCH_TYPE_WEIGHTS.values())), "spelling")
    candidates, terms = counts.where(word_llr > 0).select("word"), {}
    num_passes = math.ceil(candidates.count() / _CANDIDATES_PER_PASS)
    for pass_idx in range(num_passes):
        batch = candidates.where(pmod(xxhash64("word"), lit(num_passes)) == pass_idx)
        match_type_stats = (
            _match_term_variants(batch.toArrow()["word"].to_pylist(), counts)
            .groupBy("term", "spelling")
            .agg(
                F.sum(word_llr).alias("significance"),
                estimate_abuse_rate(
                    expr("sum(toxic / (toxic + clean))"), count("*"), prior
                ).alias("weight"),
            )
        )
        term_stats = match_type_stats.groupBy("term").agg(
            F.sum(greatest("significance", lit(0.0))).alias("significance"),
            map_from_entries(collect_list(struct("spelling", "weight"))).alias(
                "weights"
            ),
        )
        terms.update(
            term_stats.where(col("significance") >= min_significance)
            .select("term", "weights")
            .collect()
        )
        if len(terms) > max_terms:
            raise ValueError(
                f"the labels give at least {len(terms)} terms, but max_terms is {max_terms}"
            )
    if not terms:
        return Lexicon({})
    defaults = dict(enumerate(MATCH_TYPE_WEIGHTS.values()))
    terms = {term: [*(defaults | terms[term]).values()] for term in sorted(terms)}

    term_weights = counts.sparkSession.createDataFrame(
        pa.table({"term": [*terms], "weights": [*terms.values()]})
    )
    words = (
        _match_term_variants(list(terms), counts)
        .join(broadcast(term_weights), "term")
        .groupBy("word", "toxic", "clean")
    )
    words = words.agg(expr("max(weights[spelling]) as prior"))
    words = materialize(
        words.select(
            "word",
            estimate_abuse_rate(col("toxic"), total, col("prior")).alias("weight"),
        )
    )
    if (num_words := words.count()) > max_words:
        raise ValueError(
            f"the terms have {num_words} spellings, but max_words is {max_words}"
        )
    return Lexicon(terms, dict(words.collect()))


def _match_term_variants(terms: list[str], counts: DataFrame) -> DataFrame:
    """Fuzzy-join `counts` to `terms`, returning one row per matching word and `term` with its match type (`spelling`)."""
    kernel = functools.partial(_fuzzy_match_block, terms, TermTrie(terms))
    # Matching costs far more than reading, so use more partitions than the data size alone would warrant.
    words = counts.select("word", "toxic", "clean").repartition(
        counts.sparkSession.sparkContext.defaultParallelism
    )
    return flat_map_blocks(
        words,
        kernel,
        "term string, spelling int, word string, toxic double, clean double",
    )


def _fit_logistic_regression(
    prior: Sequence[float],
    evidence: np.ndarray,
    n_words: np.ndarray,
    toxic: np.ndarray,
    texts: np.ndarray,
) -> list[float]:
    """Fit a logistic regression by Newton's method, with a unit Gaussian prior centred on `prior`."""
    features = _build_features(evidence, n_words)
    coefficients = np.zeros(len(prior))
    for _ in range(25):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (texts * (predicted - toxic)) + coefficients - prior
        hessian = features.T * (
            texts * predicted * (1 - predicted)
        ) @ features + np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients.tolist()


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.ones(len(evidence)), np.log(evidence + 0.1), np.log1p(n_words / 100)],
        axis=1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _tokenize(texts: pa.Array) -> tuple[Words, list[str], np.ndarray]:
    """Tokenize a block of texts, returning its words, its vocabulary and each word's vocabulary index."""
    normalized = pc.replace_substring_regex(
        texts.cast(pa.large_string()), _QUOTATION_MARKS, '"'
    )
    words = split_alphanumeric_words(
        pc.replace_substring_regex(normalized, _OTHER_PUNCTUATION, " ")
    )
    encoded = words.strings().dictionary_encode()
    return words, _normalize_words(encoded.dictionary), encoded.indices.to_numpy()


def _normalize_words(words: pa.Array) -> list[str]:
    lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"\n")[
        0
    ].as_py()
    return (
        lines.translate(_LOOKALIKE_DIGITS)
        .decode(errors="replace")
        .lower()
        .split("\n")[: len(words)]
    )


def _fuzzy_match_terms(
    terms: list[str], trie: TermTrie, words: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all matches as parallel arrays of indices into `words`, `terms` and `MATCH_TYPE_WEIGHTS`."""
    word_idx, term_idx, edit_distances = trie.matches(words)
    same_prefix = [
        words[w][:PREFIX_LENGTH] == terms[t][:PREFIX_LENGTH]
        for w, t in zip(word_idx.tolist(), term_idx.tolist())
    ]
    return (
        word_idx,
        term_idx,
        np.where(same_prefix, edit_distances, len(MATCH_TYPE_WEIGHTS) - 1),
    )


def _fuzzy_match_block(
    terms: list[str], trie: TermTrie, words: pa.Array, *counts: pa.Array
) -> tuple:
    word_idx, term_idx, match_types = _fuzzy_match_terms(terms, trie, words.to_pylist())
    return (
        pa.array(terms, pa.string()).take(term_idx),
        match_types,
        *(column.take(word_idx) for column in (words, *counts)),
    )


def _build_shingle_sketches(texts: pa.Array, *columns: pa.Array) -> tuple:
    """Return one row per sketch shingle, with its text's columns and sketch size. A short text is a single shingle."""
    words = split_alphanumeric_words(texts)
    widths = np.minimum(words.counts, _SHINGLE_WORDS)
    text_idx, starts = expand_groups(words.counts - widths + 1)
    starts += words.offsets[text_idx]
    shingles = hash_spans(words.hashes(), starts, starts + widths[text_idx]).view(
        np.int64
    )
    sketches = [
        np.unique(hashes)[:_SKETCH_SHINGLES]
        for hashes in np.split(shingles, np.flatnonzero(run_start_mask(text_idx))[1:])
    ]
    sizes = np.fromiter(map(len, sketches), np.int64)
    text_idx = expand_groups(sizes)[0]
    return (
        np.concatenate(sketches),
        *(column.take(text_idx) for column in columns),
        sizes[text_idx],
    )


def _count_document_frequencies(texts: pa.Array) -> tuple:
    words, vocabulary, token_ids = _tokenize(texts)
    text_token_keys = np.sort(
        expand_groups(words.counts)[0] * len(vocabulary) + token_ids
    )
    return vocabulary, np.bincount(
        text_token_keys[run_start_mask(text_token_keys)] % max(len(vocabulary), 1)
    )


def _find_first_occurrences(texts: pa.Array) -> tuple:
    """Return each word's first occurrence per text, with hashes of the text and of the bigrams before and after it."""
    words, vocabulary, token_ids = _tokenize(texts)
    text_idx = expand_groups(words.counts)[0]
    hashes = words.hashes()
    _, positions = np.unique(text_idx * len(vocabulary) + token_ids, return_index=True)
    text_start = words.offsets[text_idx[positions]]
    text_stop = words.offsets[text_idx[positions] + 1]
    # At a text boundary, fall back to the next bigram on the opposite side, or to the whole text if there is none.
    starts = np.stack(
        [
            np.where(positions - 2 < text_start, positions + 3, positions - 2),
            np.where(positions + 3 > text_stop, positions - 4, positions + 1),
        ]
    )
    in_bounds = (starts >= text_start) & (starts + 2 <= text_stop)
    spans = np.vstack([text_start, np.where(in_bounds, starts, text_start)]), np.vstack(
        [text_stop, np.where(in_bounds, starts + 2, text_stop)]
    )
    span_hashes = hash_spans(hashes, *spans).view(np.int64)
    return pa.array(vocabulary, pa.string()).take(token_ids[positions]), *span_hashes


def _score_block(model: ToxicityModel, trie: TermTrie, texts: pa.Array) -> tuple:
    words, vocabulary, token_ids = _tokenize(texts)
    lexicon = model.lexicon
    vocab_weights = np.zeros(len(vocabulary))
    word_idx, term_idx, match_types = _fuzzy_match_terms(
        list(lexicon.terms), trie, vocabulary
    )
    np.maximum.at(
        vocab_weights,
        word_idx,
        np.reshape(list(lexicon.terms.values()), (-1, len(MATCH_TYPE_WEIGHTS)))[
            term_idx, match_types
        ],
    )
    for token_id in np.unique(word_idx).tolist():
        vocab_weights[token_id] = lexicon.words.get(
            vocabulary[token_id], vocab_weights[token_id]
        )

    positions = np.flatnonzero((vocab_weights > 0)[token_ids])
    positions = positions[
        run_start_mask(
            positions - np.arange(len(positions)),
            token_ids[positions],
            words.text_of(positions),
        )
    ]
    text_idx = words.text_of(positions)
    quoted = _is_quoted(words, positions)
    context = model.context
    vocabulary = pa.array(vocabulary, pa.string())

    def has_nearby_cue(cues: Collection[str]) -> np.ndarray:
        is_cue = pc.is_in(vocabulary, pa.array(list(cues), pa.string())).to_numpy(
            zero_copy_only=False
        )
        window = np.clip(
            [positions - context.window, positions + context.window + 1],
            words.offsets[text_idx],
            words.offsets[text_idx + 1],
        )
        return np.less(*np.searchsorted(np.flatnonzero(is_cue[token_ids]), window))

    hit_weights = vocab_weights[token_ids[positions]] * np.where(
        has_nearby_cue(context.reporting_words), context.reported, 1
    )
    hit_weights *= np.where(
        quoted,
        context.quoted,
        np.where(has_nearby_cue(context.addressing_words), context.addressed, 1),
    )
    evidence = np.bincount(text_idx, hit_weights, len(texts))
    columns = [
        positions - words.offsets[text_idx],
        vocabulary.take(token_ids[positions]),
        hit_weights,
        quoted,
    ]
    hits = to_list_array(
        pa.StructArray.from_arrays(columns, ["position", "word", "weight", "quoted"]),
        text_idx,
        len(texts),
    )
    return (
        _sigmoid(_build_features(evidence, words.counts) @ model.curve),
        words.counts,
        evidence,
        hits,
    )


def _is_quoted(words: Words, positions: np.ndarray) -> np.ndarray:
    quotes = np.flatnonzero(words.data == ord('"'))
    line_feeds = np.flatnonzero(words.data == ord("\n"))
    line_idx = np.searchsorted(line_feeds, words.starts[positions])
    quotes_before_line, quotes_before_word, quotes_before_eol = np.searchsorted(
        quotes,
        [line_feeds[line_idx - 1], words.starts[positions], line_feeds[line_idx]],
    )
    return ((quotes_before_word - quotes_before_line) % 2 == 1) & (
        quotes_before_eol > quotes_before_word
    ) | (words.data[line_feeds[line_idx - 1] + 1] == ord(">"))
