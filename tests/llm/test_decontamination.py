import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from starloom.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
SYMBOLS_STRATEGY = st.lists(st.integers(0, 3), max_size=40).map(
    lambda symbols: [*symbols, 0]
)


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def common_prefix_length(first, second):
    return next(
        (n for n, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )


def find_verbatim_matches(text, items):
    """Yield (item ID, item length, item offset, text offset, match length) for every pair of word offsets."""
    words = tokenize_words(text)
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for start, pos in np.ndindex(len(item), len(words)):
            yield item_id, len(item), start, pos, common_prefix_length(
                item[start:], words[pos : pos + len(item)]
            )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    items = [
        (n, " ".join(random_words(rng, length, 3)))
        for n, length in zip(range(8, 14), (4, 9, 10, 11, 25, 25))
    ]
    items += [
        (20, "ÉTÉ, x!"),
        (None, "lone item"),
        (21, None),
        (22, "?"),
        items[3],
        (23, "ha " * 12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Lone-ITEM",
        "ÉtÉ X",
        "été x",
        "ha " * 3000,
        "ha " * 9,
        items[4][1].upper() + " and more",
    ]
    texts += [" ".join(random_words(rng, rng.randrange(200), 3)) for _ in range(20)] + [
        items[5][1][:35],
        items[5][1][36:],
    ]
    return [
        *enumerate(texts),
        (None, items[2][1]),
        (12, texts[12]),
        (12, "another text"),
    ], items


@given(SYMBOLS_STRATEGY, SYMBOLS_STRATEGY)
@settings(deadline=None, database=None)
def test_suffix_array_search_finds_all_substring_occurrences(text, patterns):
    index = SuffixArray(np.array(text))
    actual = {
        (start, length): sorted(index.order[low:high])
        for length, *matches in index.search(np.array(patterns))
        for start, low, high in zip(*matches)
    }
    expected = {}
    for start, pos in np.ndindex(len(patterns), len(text)):
        for length in range(
            common_prefix_length(patterns[start : patterns.index(0, start)], text[pos:])
        ):
            expected.setdefault((start, length + 1), []).append(pos)
    assert actual == expected


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_contamination_matches_brute_force_across_block_sizes(
    spark, corpus, block_bytes
):
    docs, items = corpus
    expected = []
    for doc_id, text in docs:
        hits = [
            (i, p, n)
            for i, length, _, p, n in find_verbatim_matches(text, items)
            if n >= min(length, 10)
        ]
        positions = sorted(
            {pos + offset for _, pos, length in hits for offset in range(length)}
        )
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in hits if item_id is not None}
        )
        longest = max((length for *_, length in hits), default=0)
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(positions),
                item_ids,
                longest,
                positions,
            )
        )
    docs_df = with_conflicting_columns(
        table(spark, docs), "n_hit", "hit_spans", "item_id"
    )
    result_df = find_contamination(
        docs_df, table(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    )
    positions = (
        "flatten(transform(hit_spans, span -> sequence(span.start, span.stop - 1)))"
    )
    actual = collect_sorted_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "item_ids", "longest_match", positions
        )
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_longest_matches_report_first_occurrence(spark, corpus):
    docs, items = corpus
    expected = {}
    for doc_id, text in sorted(docs, key=lambda row: -1 if row[0] is None else row[0]):
        for item_id, _, start, pos, length in find_verbatim_matches(text, items):
            key = (item_id and str(item_id), start)
            if length > expected.get(key, (1,))[0]:
                expected[key] = (length, doc_id, pos)
    actual = collect_sorted_rows(
        find_longest_matches(
            table(spark, docs), table(spark, items, ITEMS_SCHEMA), min_words=2
        )
    )
    assert {row[:2]: row[2:] for row in actual} == expected


def test_decontaminate_preserves_clean_rows_without_shuffle(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "a leaked item"), (2, None), (2, None), (None, "clean")]),
        "n_hit",
    )
    clean_df = decontaminate(docs, table(spark, [(1, "Leaked item.")], ITEMS_SCHEMA))
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(docs.where("doc_id is distinct from 1"))
    assert "Exchange" not in get_query_plan(clean_df)


def test_handles_empty_input(spark):
    docs = table(spark, [(1, "a b")])
    items = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert collect_sorted_rows(decontaminate(docs, items.limit(0))) == [(1, "a b")]
    assert (
        collect_sorted_rows(find_contamination(docs.limit(0), items))
        == collect_sorted_rows(find_longest_matches(docs, items.limit(0)))
        == []
    )
