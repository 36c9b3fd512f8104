import re
from collections import Counter

import pytest

from starloom.llm import language
from starloom.llm.language import identify_language, train_language_profiles
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import collect_sorted_rows

EXAMPLES_SCHEMA = "lang string, text string"
SENTENCES = {
    "de": "Der Wanderer schläft über Nacht in seinem Zelt, und der Regen fällt nicht.",
    "en": "The walker sleeps through the night in the tent, and then the rain is gone.",
    "ru": "Путник спит всю ночь в палатке, и дождь не идёт.",
}


def build_ngram_profile(text, size):
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        padded = f" {word} "
        counts.update(
            [
                *word,
                *(
                    padded[i : i + n]
                    for n in (2, 3)
                    for i in range(len(padded) - n + 1)
                ),
            ]
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def find_closest_language(text, profiles, size):
    text_profile = build_ngram_profile(text, size)
    max_penalty = max(size, *map(len, profiles.values()))
    if not text_profile:
        return "und", 0

    def rank_distance(lang):
        lang_profile = profiles[lang]
        return sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else max_penalty
            )
            for rank, ngram in enumerate(text_profile)
        )

    best_lang = min(sorted(profiles), key=rank_distance)
    return best_lang, pytest.approx(
        1 - rank_distance(best_lang) / max_penalty / len(text_profile)
    )


def test_profiles_count_all_labelled_rows(spark):
    rows = [
        *SENTENCES.items(),
        ("en", "Zoo"),
        ("en", "Zoo"),
        ("en", None),
        (None, "zzz"),
        ("xx", "123"),
    ]
    expected = {
        lang: build_ngram_profile(text + " Zoo Zoo" * (lang == "en"), 60)
        for lang, text in SENTENCES.items()
    }
    assert (
        train_language_profiles(
            with_conflicting_columns(
                table(spark, rows, EXAMPLES_SCHEMA), "count", "ngram"
            ),
            size=60,
        )
        == expected
    )


def test_distances_match_brute_force_on_edge_cases(spark):
    profiles = {lang: build_ngram_profile(text, 80) for lang, text in SENTENCES.items()}
    german_with_english_prefix = "the " * 500 + "der nicht über " * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        "12 34",
        "THE RAIN",
        "ДОЖДЬ",
        "ДОЖДЬ",
        "中文",
        german_with_english_prefix,
    ]
    docs = with_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "tent")]), "score", "lang_pred"
    )
    actual = collect_sorted_rows(
        identify_language(docs, profiles, size=20).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert actual == [
        (doc_id, *find_closest_language(text, profiles, 20))
        for doc_id, text in [(None, "tent"), *enumerate(texts)]
    ]
    assert [lang for _, lang, _ in actual[-6:]] == ["und", "en", "ru", "ru", "de", "de"]


def test_handles_empty_input(spark):
    profiles = train_language_profiles(table(spark, [], EXAMPLES_SCHEMA))
    assert collect_sorted_rows(
        identify_language(table(spark, [(1, "abc")]), profiles)
    ) == [(1, "abc", "und", 0)]
    assert collect_sorted_rows(identify_language(table(spark, []), {"en": ["e"]})) == []


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(table(spark, SENTENCES.items(), EXAMPLES_SCHEMA))
