import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from starloom.llm.mixing import (
    Mixture,
    apply_mixture,
    plan_mixture,
    train_domain_classifier,
    with_sampling_rates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    table,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_sorted_rows

EXAMPLES_SCHEMA = "domain string, text string"
DOMAINS = ("code", "news", "talk")


def random_domain_text(rng, *domains):
    return " ".join(
        f"{rng.choice(domains)}{rng.randrange(20)}" for _ in range(rng.randrange(2, 30))
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    examples = [
        (domain, random_domain_text(rng, domain)) for domain in DOMAINS * 20
    ] + [(None, "code1"), ("news", None)]
    return train_domain_classifier(
        with_conflicting_columns(
            table(spark, examples, EXAMPLES_SCHEMA), "word", "feature"
        )
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    doc_domains = rng.choices(
        [("news",), ("code",), ("talk",), ("code", "news"), DOMAINS],
        (12, 3, 2, 2, 1),
        k=2000,
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(random_domain_text(rng, *domains) for domains in doc_domains),
            ]
        ),
        (None, "talk1 TALK2"),
        (9, "code3"),
    ]
    return with_conflicting_columns(
        table(spark, rows + rows[20:25] * 10), "rate", "key", "copies", "shares"
    )


def get_domain_tokens_and_rates(docs, plan):
    """Return the per-domain token counts and the sampling rate of each row."""
    rows = collect_sorted_rows(
        with_sampling_rates(docs, plan)["text", "n_tokens", "rate", "posteriors"]
    )
    assert all(
        n_tokens == len(split_ascii_words(text)) for text, n_tokens, _, _ in rows
    )
    domain_probs = np.array(
        [[dict(posteriors)[domain] for domain in DOMAINS] for *_, posteriors in rows]
    )
    assert (
        np.allclose(domain_probs.sum(axis=1), 1)
        and ((domain_probs > 0.1) & (domain_probs < 0.9)).any()
    )
    return domain_probs * [[n_tokens] for _, n_tokens, _, _ in rows], np.array(
        [rate for _, _, rate, _ in rows]
    )


def test_expected_tokens_meet_targets_and_sample_matches_plan(docs, classifier):
    plan = plan_mixture(
        docs,
        classifier,
        Mixture({"code": 4, "news": 3, "talk": 3, "absent": 5}, budget=0.9),
    )
    tokens, rates = get_domain_tokens_and_rates(docs, plan)
    assert len(rates) == docs.count() and 0 <= rates.min() < 1 < rates.max() <= 4
    assert rates @ tokens == pytest.approx(
        0.9 * tokens.sum() * np.array([0.4, 0.3, 0.3]), rel=0.005
    )
    assert rates @ tokens == pytest.approx(
        [plan.expected[domain] for domain in DOMAINS]
    )

    mixed_df = apply_mixture(docs, plan)
    assert mixed_df.columns == docs.columns and "Python" not in get_query_plan(mixed_df)
    sampled_rows = collect_sorted_rows(mixed_df)
    copy_counts = collect_sorted_rows(
        with_sampling_rates(docs, plan)["doc_id", "text", "copies"]
    )
    assert [row[:2] for row in sampled_rows] == [
        (doc_id, text) for doc_id, text, count in copy_counts for _ in range(count)
    ]
    assert sampled_rows == collect_sorted_rows(
        apply_mixture(docs.repartition(5), plan)
    ) and {*sampled_rows} <= {*collect_sorted_rows(docs)}


def test_copy_counts_are_unbiased_roundings_of_sampling_rates(spark, classifier):
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 4 = 0, 'code1 code2', 'news1 news2') as text"
    )
    plan = plan_mixture(docs, classifier, Mixture({"code": 7, "news": 3}))
    copy_stats = collect_sorted_rows(
        plan.rates.groupBy("rate").agg(avg("copies"), F.max("copies") - F.min("copies"))
    )
    assert len(copy_stats) == 2 and all(
        abs(mean - rate) < 0.015 and spread == 1 for rate, mean, spread in copy_stats
    )


def test_infeasible_targets_yield_least_squares_optimum(docs, classifier):
    plan = plan_mixture(
        docs, classifier, Mixture({"talk": 1, "news": 0}, max_rate=2), tolerance=1e-2
    )
    tokens, rates = get_domain_tokens_and_rates(docs, plan)
    available = tokens.sum(axis=0)
    targets = np.array([plan.wanted[domain] for domain in DOMAINS])
    assert targets == pytest.approx([available[0], 0, available[1] + available[2]])

    def loss(rates):
        return ((rates @ tokens - targets) ** 2 / available).sum()

    optimal_rates = np.ones(len(rates))
    domain_probs = tokens / np.maximum(tokens.sum(axis=1, keepdims=True), 1)
    for _ in range(2000):
        optimal_rates = np.clip(
            optimal_rates
            - domain_probs @ ((optimal_rates @ tokens - targets) / available),
            0,
            2,
        )
    assert (
        rates.min() == 0
        and rates.max() == 2
        and loss(rates) <= 1.02 * loss(optimal_rates)
    )


def test_handles_empty_examples_or_documents(spark, classifier):
    untrained_classifier = train_domain_classifier(table(spark, [], EXAMPLES_SCHEMA))
    docs = table(spark, [(1, "a"), (2, None)])
    upsampled_df = apply_mixture(
        docs, plan_mixture(docs, untrained_classifier, Mixture({"code": 1}, budget=2))
    )
    assert collect_sorted_rows(upsampled_df) == [
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, None),
    ]
    assert (
        collect_sorted_rows(
            apply_mixture(
                docs.limit(0), plan_mixture(docs.limit(0), classifier, Mixture({}))
            )
        )
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"code": -1})
