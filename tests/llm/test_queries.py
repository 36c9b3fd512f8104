"""Test the jobs on the sample corpus against reference SQL where possible, and by held-out accuracy otherwise."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from starloom.definitions import load_definition
from starloom.llm import queries
from tests.llm.support import split_ascii_words
from tests.support import collect_sorted_rows, run_sql, sample_dir

RULE_BASED_JOBS = ("benchmark_contamination", "repeated_passages", "near_duplicates")
MODEL_BASED_JOBS = (
    "document_languages",
    "toxicity_scores",
    "language_model_scores",
    "mixing_rates",
)


@pytest.fixture(scope="module")
def corpus_sql():
    data_dir = sample_dir("sf0.01")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    return lambda sql, **extra_tables: run_sql(sql, data_dir, **tables, **extra_tables)


@pytest.fixture(scope="module")
def results(spark):
    def run_job(name):
        return getattr(queries, name)(spark, sample_dir("sf0.01")).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in (*RULE_BASED_JOBS, *MODEL_BASED_JOBS, "document_shards")
        }


@pytest.fixture
def measure(corpus_sql, results):
    return lambda name, sql: collect_sorted_rows(
        corpus_sql(sql, result=results[name].result())
    )


@pytest.mark.parametrize("name", RULE_BASED_JOBS)
def test_job_matches_reference_sql(corpus_sql, results, name):
    actual = results[name].result()
    expected = corpus_sql(load_definition(name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("name", [*MODEL_BASED_JOBS, "document_shards"])
def test_job_returns_every_document_once(corpus_sql, measure, name):
    assert measure(name, "SELECT doc_id FROM result") == collect_sorted_rows(
        corpus_sql("SELECT doc_id FROM documents")
    )


def test_language_identification_accuracy_on_held_out_documents(measure):
    sql = "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert measure("document_languages", sql)[0][0] >= 0.99


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(measure):
    sql = "SELECT toxic, avg(predicted) FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic"
    positive_rate_by_label = dict(measure("toxicity_scores", sql))
    assert positive_rate_by_label[0] <= 0.04 and positive_rate_by_label[1] >= 0.75


def test_hmm_outperforms_exact_unigram_baseline_on_held_out_documents(measure):
    rows = measure(
        "language_model_scores",
        "SELECT result.*, text FROM result JOIN documents USING (doc_id)",
    )
    tokens_by_id = {
        row[0]: [*split_ascii_words(row[-1], lower=True), b""] for row in rows
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
        for token in tokens
    )
    total, gains = counts.total(), []
    for (
        doc_id,
        held_out,
        n_tokens,
        n_known,
        train_tokens,
        base_score,
        score,
        *_,
    ) in rows:
        tokens = tokens_by_id[doc_id]
        assert (n_tokens, n_known, train_tokens) == (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        )
        gains += [(score - base_score) / n_tokens] * held_out
    assert sum(gains) / len(gains) > 0.15


def test_mixing_rates_achieve_target_domain_weights(measure):
    sql = "SELECT domain, sum(rate * n_tokens) / (SELECT sum(n_tokens) FROM result) FROM result GROUP BY domain"
    assert dict(measure("mixing_rates", sql)) == pytest.approx(
        queries.TARGET_WEIGHTS, abs=0.005
    )


def test_predicted_domain_matches_language_for_unlabelled_documents(measure):
    sql = f"""
        SELECT avg((domain = lang)::INT) FROM result JOIN documents USING (doc_id) ANTI JOIN labels USING (doc_id)
        WHERE domain != '{queries.LOW_QUALITY}'
    """
    assert measure("mixing_rates", sql)[0][0] >= 0.97
