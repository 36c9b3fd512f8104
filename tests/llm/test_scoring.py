import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from starloom.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel
from starloom.llm.scoring import score_texts, train_language_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SEQUENCES = [[0, 1, 3, 3], [2], [3, 0, 0, 1, 2], [1, 1]]


@pytest.fixture
def model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, size=3), dirichlet([1] * 4, size=3).T
    )


def enumerate_state_paths(model, sequence):
    """Yield every hidden state path and its joint probability with the observed sequence."""
    for path in product(range(len(model.initial)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, model.initial[path[0]] * transition_prob * math.prod(
            model.emission[index] for index in zip(sequence, path)
        )


def flatten_sequences(sequences):
    return np.concatenate(sequences), np.array([*map(len, sequences)])


def tokenize_text(text):
    return [*split_ascii_words(text, lower=True), b""]


def test_likelihoods_and_expected_counts_match_brute_force(model):
    likelihoods, counts = [], np.zeros((4 + 3 + 1, 3))
    for sequence in SEQUENCES:
        likelihoods.append(
            sum(
                probability for _, probability in enumerate_state_paths(model, sequence)
            )
        )
        for path, probability in enumerate_state_paths(model, sequence):
            for index in (
                *zip(sequence, path),
                *((4 + a, b) for a, b in pairwise(path)),
                (-1, path[0]),
            ):
                counts[index] += probability / likelihoods[-1]
    assert np.allclose(
        model.log10_likelihoods(*flatten_sequences(SEQUENCES)), np.log10(likelihoods)
    )
    assert np.allclose(model.expected_counts(*flatten_sequences(SEQUENCES)), counts)


def test_em_iterations_increase_likelihood_regardless_of_partitioning(spark, model):
    rng = random.Random(1)
    sequences = [
        rng.choices(rng.choice([(0, 1), (2, 3)]), k=rng.randint(1, 60))
        for _ in range(200)
    ]
    df = table(
        spark,
        [(np.array(sequence, SYMBOL_DTYPE).tobytes(),) for sequence in sequences],
        "symbols binary",
    )
    models = [model]
    for _ in range(3):
        models.append(models[-1].improved(df, np.ones(4), piece_length=25))
    log_likelihoods = [
        hmm.log10_likelihoods(*flatten_sequences(sequences)).sum() for hmm in models
    ]
    assert all(previous < current for previous, current in pairwise(log_likelihoods))
    assert np.allclose(
        model.improved(df.repartition(5), np.ones(4), 25).emission, models[1].emission
    )


def test_single_state_model_matches_unigram_scores_beyond_symbol_and_token_limits(
    spark,
):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(random_words(rng, 30, 300) + random_words(rng, 30, 8))
            for _ in range(30)
        ),
        "x",
        "X",
    ]
    counts = Counter(token for text in train_texts for token in tokenize_text(text))
    docs = with_conflicting_columns(
        table(spark, enumerate(train_texts)), "token", "count"
    )
    trained_model = train_language_model(
        docs, states=1, passes=1, symbols=5, frequent_tokens=60
    )
    assert (
        5 < len(trained_model.vocabulary.tokens) <= 60
        and trained_model.total_tokens == counts.total()
    )

    rows = [
        (None, "W1 unseen"),
        *enumerate([*train_texts, " ".join(random_words(rng, 30_000, 400))]),
        (99, "w2"),
        (99, "w2"),
    ]
    scored_df = score_texts(
        with_conflicting_columns(table(spark, rows), "row", "score"), trained_model
    )
    for (doc_id, text), actual in zip(
        rows, collect_sorted_rows(scored_df), strict=True
    ):
        tokens = tokenize_text(text)
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert actual[:3] == (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert actual[3:] == pytest.approx(
            (unigram_score, unigram_score, 10 ** (-unigram_score / len(tokens)))
        )


def test_handles_empty_input(spark):
    untrained_model = train_language_model(table(spark, []), passes=1)
    assert collect_sorted_rows(
        score_texts(table(spark, [(1, "a b")]), untrained_model)
    ) == [pytest.approx((1, 3, 0, 0, 0, 1))]
    assert collect_sorted_rows(score_texts(table(spark, []), untrained_model)) == []
