"""Test the pipeline on a synthetic corpus with toxic text, near-duplicates, benchmark contamination and edge cases."""

import random

import pytest
from pyspark.sql.functions import count_distinct

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC = range(300, 340)
COPIES = range(400, 430)
LEAKS = range(500, 505)


def write_corpus(spark, data_dir, docs, labels, items):
    tables = {
        "documents": with_conflicting_columns(
            table(spark, docs, DOCUMENTS_SCHEMA),
            "score",
            "n_hit",
            "key",
            "copies",
            "quality",
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input rows of each pipeline stage, in execution order."""
    stage_inputs = []

    def record_inputs(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            collect_sorted_rows(docs)
        ) or stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_removes_only_its_injected_rows(spark, tmp_path, inputs):
    rng = random.Random(10)
    item, words_by_id = random_words(rng, 30), {
        doc_id: random_words(rng, 80, 200) for doc_id in range(10, 300)
    }
    words_by_id |= {
        doc_id: [*random_words(rng, 40, 200), "snorkwit", *random_words(rng, 40, 200)]
        for doc_id in TOXIC
    }
    words_by_id |= {
        doc_id: apply_random_edits(rng, words_by_id[10], doc_id % 2)
        for doc_id in COPIES
    }
    words_by_id |= {doc_id: random_words(rng, 80, 200) + item[5:15] for doc_id in LEAKS}
    docs = [
        (doc_id, " ".join(words), "en", "hot") for doc_id, words in words_by_id.items()
    ]
    docs += [
        (doc_id, " ".join(random_words(rng, 80, 200)).replace("w", "ü"), "de", None)
        for doc_id in range(600, 700)
    ]
    docs += [
        (doc_id, text, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "x")]
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, 700, 2)] + [
        (None, None, None)
    ]

    sharded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels, [(1, " ".join(item))])
    )
    for before, after, injected_ids in zip(inputs, inputs[1:], (TOXIC, COPIES, LEAKS)):
        assert {*after} == {row for row in before if row[0] not in injected_ids}
    mixed_rows = inputs[4]
    assert len({*mixed_rows}) == len(mixed_rows) == pytest.approx(
        len(inputs[3]), rel=0.02
    ) and {*mixed_rows} <= {*inputs[3]}
    assert collect_sorted_rows(sharded_df.drop("slot", "shard")) == mixed_rows
    assert sharded_df.agg(count_distinct("shard")).first()[0] > 50


@pytest.mark.parametrize(
    ("english", "labelled", "kept"),
    [(500, True, 500), (1000, True, 500), (1000, False, 1000)],
)
def test_mixing_downsamples_only_as_required_by_weights(
    spark, tmp_path, english, labelled, kept
):
    docs = [
        (doc_id, f"{lang} " * 50, lang, None)
        for doc_id, lang in enumerate(["de"] * 170 + ["en"] * english)
    ]
    data_dir = write_corpus(
        spark, tmp_path, [], [(doc_id, 1, 0) for doc_id, *_ in docs if labelled], []
    )
    mixed_df = corpus_pipeline.mix_domains(
        spark, table(spark, docs, DOCUMENTS_SCHEMA), data_dir
    )
    expected = {
        "de": 170,
        "en": kept if kept == english else pytest.approx(kept, rel=0.08),
    }
    assert dict(collect_sorted_rows(mixed_df.groupBy("lang").count())) == expected


def test_handles_empty_input(spark, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert (
        sharded_df.columns[-2:] == ["slot", "shard"]
        and collect_sorted_rows(sharded_df) == []
    )
