"""Test toxicity scoring and lexicon training. The insults are synthetic test data."""

import random

import numpy as np
import pytest

from starloom.llm.fuzzy import PREFIX_LENGTH, TermTrie, allowed_edits
from starloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Lexicon,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON_MODEL = ToxicityModel(
    Lexicon.of(["Idiot", "worthless", "loser"], harmless=["closer"])
)


def prefix_edit_distances(term, word):
    row = list(range(len(word) + 1))
    for i, term_char in enumerate(term, start=1):
        prev_row, row = row, [i]
        for j, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[j] + (term_char != word_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def predict_toxic_flags(spark, texts, model):
    scored_rows = collect_sorted_rows(
        score_toxicity(table(spark, enumerate(texts)), model)["doc_id", "score"]
    )
    assert all(0 <= score <= 1 for _, score in scored_rows)
    return [score >= TOXICITY_THRESHOLD for _, score in scored_rows]


def train_test_model(spark, toxic, clean, **limits):
    docs = table(spark, enumerate(map(" ".join, toxic + clean)))
    return train_toxicity_model(
        docs,
        table(spark, enumerate([1] * len(toxic) + [0] * len(clean)), LABELS_SCHEMA),
        **limits,
    )


def surround_with_random_words(rng, *words):
    return [*random_words(rng, 20, 60), *words, *random_words(rng, 20, 60)]


def test_trie_matches_agree_with_brute_force_edit_distance():
    rng = random.Random(8)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(80)}
        | {"a" * 29}
    )
    words = [
        "".join(rng.choices("abé🏕", (5, 5, 5, 1), k=rng.randrange(12)))
        for _ in range(500)
    ]
    words += ["a" * length for length in range(26, 40)]
    expected = set()
    for word_idx, term_idx in np.ndindex(len(words), len(terms)):
        edits = prefix_edit_distances(terms[term_idx], words[word_idx])[-1]
        prefix_matches = (
            min(prefix_edit_distances(terms[term_idx][:PREFIX_LENGTH], words[word_idx]))
            <= 1
        )
        if prefix_matches and edits <= allowed_edits(
            min(len(words[word_idx]), len(terms[term_idx]))
        ):
            expected.add((word_idx, term_idx, edits))
    assert sorted(map(tuple, TermTrie(terms).matches(words).T.tolist())) == sorted(
        expected
    )
    assert {edits for *_, edits in expected} == {0, 1, 2}


def test_flags_misspelled_insults_but_not_quotations(spark):
    toxic = [
        "IDIOT!",
        "what an idiott",
        "you wortlhess thing",
        "1d10t",
        "you ydiot…",
        'a 5" nail, idiot',
        '"hi" loser',
    ]
    toxic += ["fine " * 200_000 + "you idiot"]
    clean = [
        'He wrote "you idiot" there.',
        "„Idiot“ ist grob",
        "> you idiot\nPlease stop.",
        "the word idiot is old",
    ]
    clean += ["come closer, you", "a patriot", *EDGE_CASE_TEXTS]
    assert predict_toxic_flags(spark, toxic + clean, LEXICON_MODEL) == [True] * len(
        toxic
    ) + [False] * len(clean)


def test_hit_positions_and_weights_are_computed_per_document(spark):
    docs = table(spark, [(1, "you"), (2, 'Loser loser, a "losser"'), (3, "loser")])
    scored_df = score_toxicity(
        with_conflicting_columns(docs, "score", "hits").coalesce(1), LEXICON_MODEL
    )
    assert collect_sorted_rows(
        scored_df["doc_id", "hits.position", "hits.word", "hits.weight", "hits.quoted"]
    ) == [
        (1, [], [], [], []),
        (2, [0, 3], ["loser", "losser"], [1, 0.2], [False, True]),
        (3, [0], ["loser"], [1], [False]),
    ]


def test_drop_toxic_preserves_clean_rows_without_shuffle(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "you idiot"), (2, None), (2, None), (None, "fine")]), "score"
    )
    clean_df = drop_toxic(docs, LEXICON_MODEL)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df
    ) == collect_sorted_rows(docs.where("doc_id is distinct from 1"))
    assert "Exchange" not in get_query_plan(clean_df)


def test_learns_terms_from_labels_ignoring_duplicates(spark):
    rng = random.Random(9)

    def make_text(*words):
        return " ".join(
            [*random_words(rng, 20, 60), *words, *random_words(rng, 20, 60)]
        )

    toxic = [make_text("snorkwit", "w1", "grumblefop") for _ in range(10)]
    toxic += [make_text(rng.choice(["snorkwit", "grumblefop"])) for _ in range(40)] + [
        make_text("snorkwit", "meadow")
    ] * 50
    clean = (
        [make_text("snorkwig") for _ in range(10)]
        + [make_text() for _ in range(400)]
        + [None, ""]
    )
    labels = [
        *enumerate([1] * len(toxic) + [0] * len(clean)),
        (0, 0),
        (None, 1),
        (300, None),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        table(spark, enumerate(toxic + clean)), "toxic", "word"
    )
    model = train_toxicity_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert sorted(model.lexicon.terms) == ["grumblefop", "snorkwit"]
    unseen = [
        make_text("snorkwit"),
        make_text("grumbelfop", "or", "grumblefopp"),
        make_text("meadow"),
        make_text("snorkwig"),
        "",
    ]
    assert predict_toxic_flags(spark, unseen, model) == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(("label", "edits"), [("toxic", 0), ("toxic", 1), ("clean", 1)])
def test_learned_terms_are_unchanged_when_a_third_of_rows_are_near_duplicates(
    spark, label, edits
):
    rng = random.Random(11)
    texts = {
        "toxic": [surround_with_random_words(rng, "snorkwit") for _ in range(20)],
        "clean": [surround_with_random_words(rng) for _ in range(380)],
    }
    original = [
        "meadow",
        *surround_with_random_words(rng, "snorkwit", "w1", "w2", "orchard"),
    ]
    texts[label] += [apply_random_edits(rng, original, edits) for _ in range(200)]
    model = train_test_model(spark, **texts)
    assert list(model.lexicon.terms) == ["snorkwit"]
    if label == "toxic":
        unseen = [
            " ".join(surround_with_random_words(rng, word))
            for word in ("snorkwit", "orchard")
        ]
        assert predict_toxic_flags(spark, unseen, model) == [True, False]


def test_learns_term_from_few_labels(spark):
    rng = random.Random(12)
    toxic = [
        surround_with_random_words(rng, "snorkwit", benign_word)
        for benign_word in ("meadow", "orchard", "harbour")
    ]
    assert list(
        train_test_model(
            spark, toxic, [surround_with_random_words(rng) for _ in range(20)]
        ).lexicon.terms
    ) == ["snorkwit"]


def test_learns_single_occurrence_spelling_variants_from_all_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr("starloom.llm.toxicity._CANDIDATES_PER_PASS", 16, raising=False)
    rng = random.Random(13)
    spellings = [f"grumblefop{letter}" for letter in "abcdef"]
    toxic = [
        surround_with_random_words(rng, word)
        for word in (*spellings, *"abcdefghijklmnopqrst")
    ]
    model = train_test_model(
        spark, toxic, [surround_with_random_words(rng) for _ in range(300)], max_terms=6
    )
    assert list(model.lexicon.terms) == spellings


@pytest.mark.parametrize("bound", ["max_terms", "max_words"])
def test_rejects_oversized_lexicon_instead_of_truncating(spark, bound):
    rng = random.Random(14)
    toxic = [
        surround_with_random_words(rng, word)
        for word in ("snorkwit", "grumblefop") * 10
    ]
    with pytest.raises(ValueError, match=bound):
        train_test_model(
            spark,
            toxic,
            [surround_with_random_words(rng) for _ in range(200)],
            **{bound: 1},
        )


def test_model_trained_on_empty_input_flags_nothing(spark):
    model = train_toxicity_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert (
        predict_toxic_flags(spark, ["you idiot", None], model) == [False, False]
        and predict_toxic_flags(spark, [], LEXICON_MODEL) == []
    )
