import random

import numpy as np
import pytest

from starloom.llm.arrays import mix64
from starloom.llm.recompression import compute_window_anchors
from starloom.llm.repeats import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_repetitive_sequence(rng, vocab_size, n_segments):
    """Generate token IDs with repeated spans, runs and short periodic patterns in varying contexts."""
    words = rng.choices(range(vocab_size), k=80)
    for _ in range(n_segments):
        start = rng.randrange(len(words))
        pattern = rng.choices(range(vocab_size), k=rng.randrange(1, 4))
        words += words[start : start + rng.randrange(120)] + pattern * rng.choice(
            (1, 1, 1, 2, 9, 40)
        )
    return words


def expected_retained_words(rows, window):
    def get_ngrams(text):
        words = split_ascii_words(text)
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_id_by_ngram |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        words = split_ascii_words(text)
        yield doc_id, len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize("window", [1, 2, 7, 16, 50])
@pytest.mark.parametrize("vocabulary", [2, 5, 1000])
def test_identical_windows_share_anchor_regardless_of_context(window, vocabulary):
    words = make_repetitive_sequence(random.Random(window), vocabulary, 600)
    starts = np.arange(len(words) - window + 1)
    anchors = compute_window_anchors(
        mix64(np.array(words, np.uint64), 1), starts, window
    ).tolist()
    seen = {}
    assert all(
        seen.setdefault(tuple(words[pos : pos + window]), anchor) == anchor
        for pos, anchor in enumerate(anchors)
    )
    assert len(seen) < len(anchors)


def test_anchors_are_sparse_and_disjoint_for_unrelated_text():
    words = mix64(np.random.default_rng(0).zipf(1.2, 100_000).astype(np.uint64))
    anchors = compute_window_anchors(words, np.arange(len(words) - 49), 50)
    assert np.count_nonzero(np.diff(anchors)) < len(words) / 15
    assert len(np.intersect1d(anchors[:49_000], anchors[51_000:])) == 0


@pytest.mark.parametrize("window", [50, 6])
def test_removed_words_match_brute_force(spark, as_if_huge, window):
    rng = random.Random(4)
    passage = random_words(rng, 120)
    repetitive_words = [f"t{word}" for word in make_repetitive_sequence(rng, 4, 150)]
    texts = [
        random_words(rng, rng.randrange(30))
        + apply_random_edits(rng, passage, edits)
        + random_words(rng, 9)
        for edits in [0, 0, 1, 2] * 10
    ]
    texts += [
        repetitive_words[start : start + 400]
        for start in range(0, len(repetitive_words), 400)
    ]
    texts += [
        passage[:49],
        passage[3:53],
        ["ha"] * 60,
        ["ha"] * 49,
        ["ha"] * 20_000,
        random_words(rng, 60) * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n\t"]).join(words) for words in texts),
        " ".join(passage).upper(),
    ]
    rows = [
        *zip(rng.sample(range(-99, 900), len(texts)), texts),
        (None, texts[8]),
        (950, texts[8]),
        (950, texts[8]),
    ]
    duplicate_id_text = " ".join(random_words(rng, 70))
    rows += [(-200, duplicate_id_text), (-200, f"{duplicate_id_text} more")]
    cleaned_df = remove_repeated_spans(
        with_conflicting_columns(
            table(spark, rows), "n_words", "key", "spans", "anchor"
        ),
        window,
    )
    actual = [
        (*row, split_ascii_words(text))
        for *row, text in collect_sorted_rows(
            cleaned_df["doc_id", "n_words", "n_removed", "text"]
        )
    ]
    assert sorted(actual, key=str) == sorted(
        expected_retained_words(rows, window), key=str
    )


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta b  c\ny é a b c\n"),
        (3, "a b c"),
        (4, None),
        (5, ""),
    ]
    cleaned_df = remove_repeated_spans(table(spark, rows), window=3)
    assert collect_sorted_rows(
        cleaned_df["doc_id", "text", "removed_spans.start", "removed_spans.stop"]
    ) == [
        (1, "a b c", [], []),
        (2, " x\ty é ", [1, 6], [4, 9]),
        (3, "", [0], [3]),
        (4, None, [], []),
        (5, "", [], []),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(remove_repeated_spans(table(spark, []))) == []
