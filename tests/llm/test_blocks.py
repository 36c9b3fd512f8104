"""Test the shared kernels against pure-Python reference implementations."""

import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from starloom.llm.arrays import hash_spans
from starloom.llm.blocks import with_kernel_columns, split_into_blocks
from starloom.llm.corpus import sample_labelled_docs
from starloom.llm.words import split_lowercase_words
from tests.llm.support import split_ascii_words, table
from tests.support import get_query_plan, collect_sorted_rows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé\0 \n\x1c", max_size=40), min_size=1, max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_python_split(texts):
    words = split_lowercase_words(pa.array(texts, pa.string()))
    expected = [split_ascii_words(text, lower=True) for text in texts]
    flattened = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert words.strings().to_pylist() == flattened and words.counts.tolist() == [
        *map(len, expected)
    ]
    assert len({*zip(flattened, hashes)}) == len({*flattened}) == len({*hashes})


def test_span_hashes_depend_only_on_content():
    hashes = split_lowercase_words(pa.array(["a b c a b c b a"])).hashes()
    first, duplicate, swapped, longer = hash_spans(
        hashes, np.array([0, 3, 6, 0]), np.array([2, 5, 8, 3])
    )
    assert first == duplicate and len({first, swapped, longer}) == 3


def test_oversized_text_gets_separate_block():
    texts = pa.array(["a", "b", "c" * 5000, None])
    assert [len(block) for (block,) in split_into_blocks([texts], 1000)] == [2, 1, 1]


def test_filter_on_kernel_column_evaluates_kernel_once(spark):
    df = with_kernel_columns(
        table(spark, [(1, "a b")]),
        lambda texts: [split_lowercase_words(texts).counts],
        "n long",
        "text",
    )
    assert get_query_plan(df.where("n > 1")).count("ArrowEvalPython") == 1


def test_pickled_kernel_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer)(pyarrow.array(['a b'])).counts)"
    pickled_kernel = cloudpickle.dumps(split_lowercase_words, pickle.HIGHEST_PROTOCOL)
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], input=pickled_kernel, cwd=tmp_path
        )
        == b"[2]\n"
    )


def test_labelled_sample_is_bounded_and_ignores_null_and_duplicate_labels(spark):
    labels_df = table(
        spark,
        [(None, 1), (500, None), *((n % 400, n // 400) for n in range(800))],
        "doc_id long, mark int",
    )
    docs_df = spark.range(600).selectExpr("id as doc_id", "'mine' as mark")
    assert collect_sorted_rows(
        sample_labelled_docs(docs_df, labels_df, "mark", 1000)
    ) == [(n, 1) for n in range(400)]
    assert 70 <= sample_labelled_docs(docs_df, labels_df, "mark", 100).count() <= 100
