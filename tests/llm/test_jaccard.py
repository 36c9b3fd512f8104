import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starloom.llm import jaccard
from starloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

# Low enough that even a small corpus has tokens in every frequency class.
LOW_LIMITS = (3, 8)


def shingles(text, width=5):
    words = split_ascii_words(text, lower=True)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(sets, threshold):
    exact_threshold = Fraction(str(threshold))
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    return {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= exact_threshold * len(sets[a] | sets[b])
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base_texts = [random_words(rng, length) for length in (6, 12, 40, 90, 90, 3000)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(2 + len(base_text) // 25))
        for base_text in base_texts
        for _ in range(9)
    ]
    chain = random_words(rng, 300)
    texts += [chain[start : start + 100] for start in range(0, 200, 9)]
    boundary = random_words(rng, 104)
    texts += [
        boundary,
        boundary[:84],
        boundary[21:],
        boundary[:4],
        boundary[:4],
        boundary[:3],
        ["ha"] * 5,
        ["ha"] * 500,
    ]
    texts += [base_texts[3] + random_words(rng, 60) for _ in range(9)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, texts),
        "\n".join(boundary).upper(),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.95, 1])
def test_similar_sets_share_signature_that_passes_position_filter(threshold):
    rng = random.Random(2)
    config = SimilarityConfig(threshold, class_limits=LOW_LIMITS)
    sets = []
    for size in (2, 5, 19, 21, 40, 85, 170):
        pool = [rng.getrandbits(63) for _ in range(size)]
        sets += [
            {*rng.sample(pool, rng.randint(max(1, int(size * threshold)), size))}
            for _ in range(12)
        ]
    counts = Counter(token for tokens in sets for token in tokens)

    def get_size_bounds_by_signature(tokens):
        shared = sorted(
            (token for token in tokens if counts[token] > 1),
            key=lambda token: (counts[token], token),
        )
        signatures = jaccard.prefix_signatures(
            config, len(tokens), shared, [counts[token] for token in shared]
        )
        return {
            key: config.largest_partner(len(tokens), len(tokens) - missing)
            for key, missing in signatures.items()
        }

    size_bounds = [*map(get_size_bounds_by_signature, sets)]
    similar_pairs = find_similar_pairs(sets, threshold)
    assert similar_pairs
    for a, b in similar_pairs:
        assert any(
            max_size >= len(sets[b]) and size_bounds[b].get(key, 0) >= len(sets[a])
            for key, max_size in size_bounds[a].items()
        )


def test_groups_match_brute_force(spark, as_if_huge, texts):
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, "all alone"),
        (3, texts[3]),
        (3, "a namesake"),
    ]
    sets = [shingles(text) for _, text in rows]
    groups = [{row} for row in range(len(rows))]
    for a, b in find_similar_pairs(sets, 0.8):
        merged = groups[a] | groups[b]
        groups = [
            merged if row in merged else group for row, group in enumerate(groups)
        ]
    min_doc_ids = [
        min({rows[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "key", "size", "set_id", "component_id"
    )
    actual = collect_sorted_rows(
        find_near_duplicate_groups(docs, SimilarityConfig(class_limits=LOW_LIMITS))
    )
    assert Counter(actual) == Counter(
        zip([doc_id for doc_id, _ in rows], map(len, sets), min_doc_ids)
    )


def test_jaccard_join_finds_all_similar_pairs(spark, texts):
    members, pairs = jaccard_join(
        table(spark, enumerate(texts)),
        SimilarityConfig(0.6, width=3, class_limits=LOW_LIMITS),
    )
    sets = [shingles(text, 3) for text in texts]
    set_ids = [set_id for *_, set_id in collect_sorted_rows(members)]
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in find_similar_pairs(sets, 0.6)
    )
    expected = {
        (*sorted((set_ids[a], set_ids[b])), similarity)
        for a, b, similarity in scored_pairs
    }
    assert collect_sorted_rows(pairs) == sorted(
        pair for pair in expected if pair[2] < 1
    )
    assert all(a == b for a, b, similarity in expected if similarity == 1)


def test_verification_cost_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(5)
    original = random_words(rng, 150)
    near_duplicates = [
        original,
        *(apply_random_edits(rng, original, rng.randrange(1, 3)) for _ in range(1500)),
    ]
    candidate_counts = []
    original_verify = jaccard._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(
            candidates.select("set_id", "other.set_id").distinct().count()
        )
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    groups = find_near_duplicate_groups(
        table(spark, enumerate(map(" ".join, near_duplicates)))
    )
    assert {component for *_, component in collect_sorted_rows(groups)} == {0} and sum(
        candidate_counts
    ) < 5 * len(near_duplicates)


def test_deduplication_keeps_one_unchanged_row_per_group_with_one_shuffle(spark):
    text = " ".join(random_words(random.Random(1), 60))
    retained_rows = [
        (None, "alone"),
        (2, text),
        (5, "other"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [(None, text), (2, text), (5, f"{text} more"), (7, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            table(spark, duplicate_rows + retained_rows), "key", "leader"
        )
    )
    expected_df = with_conflicting_columns(table(spark, retained_rows), "key", "leader")
    assert deduplicated_df.columns == expected_df.columns and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(expected_df)
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert get_query_plan(deduplicated_df.select("*")).count("Exchange") == len(
            ["documents", "dropped keys"]
        )


def test_handles_empty_input(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(table(spark, []))) == []
