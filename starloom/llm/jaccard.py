"""An exact Jaccard self-join on word shingles using token-combination prefixes (based on Wang et al., SIGMOD 2016).

Each text is represented as its set of distinct `width`-word shingles, split on ASCII whitespace with A-Z
lowercased. A shorter text forms a single shingle. A text with no words has an empty set and never matches. Shingles
("tokens") and sets are identified by 64-bit hashes.

1. Documents with identical sets are collapsed into one equivalence class, so exact duplicates are never paired.
2. A filter on extended, hash-ordered prefixes prunes sets that share too few tokens with all other sets combined.
3. Exact token frequencies are computed for the remaining sets, and each set is sorted by ascending frequency. Its
   prefix is indexed by signatures: single tokens for rare tokens, and combinations of two or three for frequent
   ones, with the prefix extended to compensate. Similar sets always share a signature.
4. Candidate pairs that share a signature and pass the position and size filters are verified on their full sets.
"""

import bisect
import functools
import itertools
import operator
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    sort_array,
    struct,
    xxhash64,
)

from starloom.llm.arrays import (
    to_list_array,
    run_start_mask,
    expand_groups,
    mix64,
    sizes_to_offsets,
    hash_spans,
)
from starloom.llm.blocks import with_kernel_columns, flat_map_blocks, unique_column_name
from starloom.llm.corpus import row_key
from starloom.llm.words import split_lowercase_words
from starloom.operators.graph import connected_components
from starloom.operators.lookups import skew_aware_join, top_per_key
from starloom.runtime.scratch import ScratchScope, materialize, release

# The prefixes in step 2 are extended by one token, plus one more per this many tokens in the set.
_TOKENS_PER_EXTENSION = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `width`-word shingles is at least `threshold`.

    Tokens that occur in at least `class_limits[0]` sets are indexed in pairs, those that reach the next limit in
    triples, and so on. The limits only affect performance, never the result.
    """

    threshold: float = 0.8
    width: int = 5
    class_limits: Sequence[int] = (16, 1024)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @functools.cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, so that all comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap needed to match a set of this size, which is also the minimum size of a match."""
        return -(-size * self.ratio[0] // self.ratio[1])

    def largest_partner(self, size: int, overlap: int) -> int:
        """Return the size of the largest set that can match a set of this size with the given overlap."""
        return overlap * sum(self.ratio) // self.ratio[0] - size


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    The row's own id is included and null ids are ignored, so `component_id` is null only if every id in the component
    is. Rows with the same id but different texts are separate documents. No other columns are returned.

    A candidate pair is verified only if it could merge two groups, so large groups are not expanded into all pairs.
    """
    return _assign_groups(docs, similarity).select(
        "key.doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id (nulls last), unchanged, from each group of `find_near_duplicate_groups`.

    Ties are broken by hashing the row's values. Each text with no words forms its own group, but rows with the same
    id and text are always deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    dropped_col = unique_column_name(docs, "dropped")
    duplicates = (
        _assign_groups(docs, similarity)
        .where("key != leader")
        .selectExpr(f"key as {key_col}", f"true as {dropped_col}")
    )
    # Avoid an anti join: Spark would push it below the deduplication that keeps repeated rows from creating a hot key.
    flagged = _deduplicate_by_key(docs.withColumn(key_col, row_key()), key_col).join(
        duplicates, key_col, "left"
    )
    return flagged.where(isnull(dropped_col)).drop(key_col, dropped_col)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return all matches, as equivalence class membership and pairs of matching classes.

    The first DataFrame has each row's `doc_id`, `n_shingles` and `set_id` (null for an empty set). Rows with the same
    `set_id` all match each other. The second has each pair of matching sets `a` < `b` with its `jaccard` similarity.
    """
    with ScratchScope() as scope:
        members, sets, postings = _build_index(docs, similarity)
        pairs = _join_postings(postings, postings).where("set_id < other.set_id")
        membership = members.select(
            "key.doc_id", col("size").alias("n_shingles"), "set_id"
        )
        return scope.keep(membership), scope.keep(_verified(pairs, sets, similarity))


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key` and set `size`, with its group's `component_id` and representative key (`leader`)."""
    with ScratchScope() as scope:
        members, sets, postings = _build_index(docs, similarity)
        star_components = materialize(
            connected_components(
                _verified(_star_candidates(postings), sets, similarity)
            )
        )
        cross_edges = _verified(
            _cross_component_candidates(postings, star_components), sets, similarity
        ).select("a", "b")
        labeled = materialize(
            _with_component(
                members, connected_components(cross_edges.union(star_components))
            )
        )
        non_empty_docs = labeled.where("set_id is not null")
        empty_docs = labeled.where("set_id is null")
        leaders = non_empty_docs.groupBy("component").agg(
            expr("min_by(key, (key.doc_id is null, key)) as leader")
        )
        with_leader = skew_aware_join(
            non_empty_docs, leaders, "component", skewed_like=non_empty_docs
        )
        assignments = with_leader.unionByName(
            empty_docs.withColumn("leader", col("key"))
        )
        return scope.keep(
            assignments.selectExpr(
                "key", "size", "leader", "leader.doc_id as component_id"
            )
        )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the set membership of all rows, the shared tokens of the candidate sets, and their signature postings."""
    texts = docs.select(row_key().alias("key"), "text")
    members, candidate_keys = _apply_prefix_filter(texts, similarity)
    kernel = functools.partial(_build_token_lists, similarity)
    representatives = (
        _deduplicate_by_key(texts, "key").join(candidate_keys, "key").select("text")
    )
    full_sets = materialize(
        flat_map_blocks(representatives, kernel, "set_id long, tokens array<long>")
    )

    # Tokens occur once per set, so duplicates create no hot keys. AQE handles the skew caused by common passages.
    tokens = full_sets.select(
        "set_id", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    shared_tokens = materialize(tokens.groupBy("token").count().where("count > 1"))
    ranked = tokens.join(shared_tokens, "token").groupBy("set_id", "size")
    ranked = ranked.agg(
        sort_array(collect_list(struct("count", "token"))).alias("ranked")
    )
    sets = materialize(
        ranked.selectExpr(
            "set_id", "size", "ranked.token as tokens", "ranked.count as counts"
        )
    )
    release(full_sets, shared_tokens)

    schema = (
        "signature long, set_id long, size long, largest_partner long, centrality float"
    )
    return (
        members,
        sets,
        materialize(
            flat_map_blocks(
                sets, functools.partial(_build_postings, similarity), schema
            )
        ),
    )


def _deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per id and text. Duplicates are dropped before the shuffle, which a later join can reuse."""
    rank_col = unique_column_name(df, "rank")
    tiebreaker = struct("*").dropFields("text").cast("string")
    return top_per_key(df, [key], [xxhash64(tiebreaker)], 1, rank_col).drop(rank_col)


def _apply_prefix_filter(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key`, `set_id` and `size`, and one representative key per set that passes the prefix filter."""
    schema = "set_id long, size long, prefix array<long>, most_private long"
    prefixes = materialize(
        with_kernel_columns(
            texts, functools.partial(_build_prefixes, similarity), schema, "text"
        ).drop("text")
    )
    token_owners = prefixes.select("set_id", explode("prefix").alias("token")).groupBy(
        "token"
    )
    token_owners = token_owners.agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set_id")
    )
    unshared_counts = (
        token_owners.where("set_id = last_set_id")
        .groupBy("set_id")
        .agg(F.count("*").alias("private"))
    )
    sets = (
        prefixes.where("size > 0")
        .groupBy("set_id", "most_private")
        .agg(F.min("key").alias("key"))
    )
    candidate_sets = sets.join(unshared_counts, "set_id", "left").where(
        "coalesce(private, 0) <= most_private"
    )
    results = materialize(prefixes.select("key", "set_id", "size")), materialize(
        candidate_sets.select("key")
    )
    release(prefixes)
    return results


def _star_candidates(postings: DataFrame) -> DataFrame:
    """Pair each posting with its signature's most central set (`other`), which connects most of a near-duplicate group."""
    hub = F.max(struct("centrality", "set_id", "size", "largest_partner")).alias(
        "other"
    )
    hubs = (
        postings.groupBy("signature")
        .agg(hub, F.count("*").alias("sets"))
        .where("sets > 1")
        .drop("sets")
    )
    return skew_aware_join(
        postings, hubs, "signature", "inner", skewed_like=postings
    ).where(_is_candidate_pair())


def _cross_component_candidates(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return all candidate pairs that span two components, without self-joining a signature's largest component."""
    labeled = materialize(_with_component(postings.drop("centrality"), components))
    component_stats = labeled.groupBy("signature", "component").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_size"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        expr("max_by(component, (sets, component)) as majority"),
        F.min("least_size").alias("least_size"),
        F.max("most_size").alias("most_size"),
        F.count("*").alias("components"),
    )
    cross_postings = skew_aware_join(
        labeled,
        materialize(signature_stats.where("components > 1")),
        "signature",
        "inner",
    )
    cross_postings = materialize(
        cross_postings.where("largest_partner >= least_size and size <= most_size")
    )
    return _join_postings(
        cross_postings, cross_postings.where("component != majority")
    ).where("component != other.component")


def _join_postings(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    """Join each posting to every candidate match (`other`) with the same signature. Frequent signatures are salted."""
    other_postings = other_postings.select(
        "signature", struct("*").dropFields("signature").alias("other")
    )
    return skew_aware_join(
        postings, other_postings, "signature", "inner", skewed_like=postings
    ).where(_is_candidate_pair())


def _is_candidate_pair() -> Column:
    return expr(
        "set_id != other.set_id and other.size <= largest_partner and size <= other.largest_partner"
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct candidate pairs that meet the threshold.

    Tokens unique to one set cannot contribute to an overlap, so they are not shuffled.
    """
    pair_exprs = (
        "least(set_id, other.set_id) as a",
        "greatest(set_id, other.set_id) as b",
    )
    joined = pairs = materialize(candidates.selectExpr(*pair_exprs).distinct())
    for side in ("a", "b"):
        side_sets = sets.select("set_id", col("size").cast("long"), "tokens").toDF(
            side, f"size_{side}", f"tokens_{side}"
        )
        joined = skew_aware_join(
            joined, side_sets, side, "inner", skewed_like=pairs, salt_by=["a", "b"]
        )
    # Wrapping the expression in explode() stops Spark from recomputing the intersection for each use of the overlap.
    overlap_expr = (
        "explode(array(bigint(size(array_intersect(tokens_a, tokens_b))))) as overlap"
    )
    overlaps = joined.selectExpr("a", "b", "size_a + size_b as sizes", overlap_expr)
    numerator, denominator = similarity.ratio
    matches = overlaps.where(
        f"{denominator} * overlap >= {numerator} * (sizes - overlap)"
    )
    return matches.selectExpr("a", "b", "overlap / (sizes - overlap) as jaccard")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, components.toDF("set_id", "component"), "set_id")
    return joined.withColumn("component", coalesce("component", "set_id"))


def _build_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each text's set id and size, and the concatenated tokens of all sets, sorted within each set."""
    words = split_lowercase_words(texts)
    widths = np.minimum(words.counts, similarity.width)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx, starts = expand_groups(shingle_counts)
    starts += words.offsets[text_idx]
    tokens = hash_spans(words.hashes(), starts, starts + widths[text_idx])
    for start, stop in itertools.pairwise(sizes_to_offsets(shingle_counts).tolist()):
        tokens[start:stop].sort()
    distinct_mask = run_start_mask(text_idx, tokens)
    tokens = tokens[distinct_mask]
    sizes = np.bincount(text_idx[distinct_mask], minlength=len(texts))
    hash_sums = np.zeros(len(texts), np.uint64)
    np.add.at(hash_sums, text_idx[distinct_mask], tokens)
    return (
        pa.array(mix64(hash_sums, sizes).view(np.int64), mask=sizes == 0),
        sizes,
        tokens.view(np.int64),
    )


def _build_token_lists(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    set_ids, sizes, tokens = _build_shingle_sets(similarity, texts)
    return set_ids, to_list_array(tokens, expand_groups(sizes)[0], len(texts))


def _build_prefixes(similarity: SimilarityConfig, texts: pa.Array) -> tuple:
    """Return each text's set id, size, extended prefix and the maximum number of unshared tokens allowed in that prefix.

    If the prefixes of two matching sets are both extended by k tokens, they contain the first k shared tokens.
    """
    set_ids, sizes, tokens = _build_shingle_sets(similarity, texts)
    min_overlap = similarity.least_overlap(sizes)
    prefix_lengths = np.minimum(
        sizes, sizes - min_overlap + 1 + sizes // _TOKENS_PER_EXTENSION
    )
    text_idx, position = expand_groups(prefix_lengths)
    prefixes = to_list_array(
        tokens[sizes_to_offsets(sizes)[text_idx] + position], text_idx, len(texts)
    )
    return (
        set_ids,
        sizes,
        prefixes,
        prefix_lengths - (1 + min_overlap // _TOKENS_PER_EXTENSION),
    )


def _build_postings(
    similarity: SimilarityConfig,
    set_ids: pa.Array,
    sizes: pa.Array,
    tokens: pa.Array,
    counts: pa.Array,
) -> tuple:
    row_idx = []
    signatures = []
    max_match_sizes = []
    centrality = []
    for index, size in enumerate(sizes.to_pylist()):
        frequencies = counts[index].values.to_numpy()
        set_signatures = prefix_signatures(
            similarity,
            size,
            tokens[index].values.to_numpy().tolist(),
            frequencies.tolist(),
        )
        row_idx += [index] * len(set_signatures)
        signatures += set_signatures
        max_match_sizes += [
            similarity.largest_partner(size, size - num_missing)
            for num_missing in set_signatures.values()
        ]
        centrality.append(np.log(frequencies).sum() / size)
    row_idx = np.array(row_idx, np.int64)
    return (
        signatures,
        set_ids.take(row_idx),
        sizes.take(row_idx),
        max_match_sizes,
        np.array(centrality, np.float32)[row_idx],
    )


def prefix_signatures(
    similarity: SimilarityConfig, size: int, tokens: list[int], counts: list[int]
) -> dict[int, int]:
    """Map each signature of a set to the number of its tokens a match must lack if they share no earlier signature.

    `tokens` holds the tokens that also occur in other sets, in ascending frequency. Combinations are only formed within
    a bucket: a hash partition of a frequency class, sized to hold few of a prefix's tokens. Two sets are compared under
    the smaller set's partitioning, so a set is indexed under the partitioning of every possible match up to its own size.
    """
    min_overlap = similarity.least_overlap(size)
    max_missing, signatures = size - min_overlap, {}

    def index_prefix(bucket_bits: int, class_limits: Sequence[int]) -> bool:
        """Add the prefix's signatures and return whether the set had enough tokens for a complete prefix."""
        num_missing = size - len(tokens)
        buckets = defaultdict(list)
        for token, count in zip(tokens, counts):
            if num_missing > max_missing:
                break
            frequency_class = bisect.bisect_right(class_limits, count)
            bucket = buckets[frequency_class, token % 2**bucket_bits]
            for other_tokens in itertools.combinations(bucket, frequency_class):
                signature = functools.reduce(operator.xor, other_tokens, token)
                signatures[signature] = min(
                    num_missing, signatures.get(signature, num_missing)
                )
            # A matching set can contain a bucket's first few tokens without sharing a combination.
            num_missing += len(bucket) >= frequency_class
            bucket.append(token)
        return num_missing > max_missing

    min_bits, max_bits = (
        ((set_size - similarity.least_overlap(set_size)) // 4).bit_length()
        for set_size in (min_overlap, size)
    )
    if not all(
        [
            index_prefix(bucket_bits, similarity.class_limits)
            for bucket_bits in range(min_bits, max_bits + 1)
        ]
    ):
        # Matching sets share no combination only if both are too small for a complete prefix, so both use this fallback.
        index_prefix(max_bits, ())
    return signatures
