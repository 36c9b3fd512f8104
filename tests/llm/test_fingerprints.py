import random
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from starloom.llm.fingerprints import (
    SKETCH_WIDTH,
    compare_fingerprints,
    compare_versions,
    with_fingerprint,
    with_paragraph_digests,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAIRS_SCHEMA = "id int, old string, new string"


def split_paragraphs(text):
    return re.findall(r"[^\r\n]+", text or "")


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(6)
    cases = [
        (5, 0),
        (5, 1),
        (30, 8),
        (20_000, 3),
        (3000, 900),
        *((40, edits) for edits in range(60)),
    ]
    versions = [
        (
            lines := random_words(rng, size, vocabulary=size),
            apply_random_edits(rng, lines, edits),
        )
        for size, edits in cases
    ]
    texts = [("\n".join(old), "\r\n\n".join(new)) for old, new in versions]
    texts += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        ("y" * 70_000, "y" * 69_999 + "z"),
    ]
    return [(pair_id, *pair) for pair_id, pair in enumerate([*texts, texts[1]])]


def test_compare_versions_recovers_exact_paragraph_diff(spark, pairs):
    df = compare_versions(
        with_conflicting_columns(
            table(spark, pairs, PAIRS_SCHEMA), "fingerprint", "new_change"
        ),
        "old",
        "new",
    )
    df = df.select("id", "old", "new", "new_change.*")
    for side in ("old", "new"):
        df = with_paragraph_digests(df, side).withColumnRenamed(
            "digests", f"{side}_digests"
        )
    actual = collect_sorted_rows(
        df[
            "id",
            "removed",
            "added",
            "old_digests",
            "new_digests",
            "likeness",
            "sketch_width",
        ]
    )
    for (_, old, new), (
        _,
        removed,
        added,
        old_digests,
        new_digests,
        similarity,
        _,
    ) in zip(pairs, actual, strict=True):
        before = Counter(split_paragraphs(old))
        after = Counter(split_paragraphs(new))
        paragraph_by_digest = dict(
            zip(
                old_digests + new_digests,
                split_paragraphs(old) + split_paragraphs(new),
                strict=True,
            )
        )
        assert (
            Counter(map(paragraph_by_digest.get, removed)) == before - after
            and Counter(map(paragraph_by_digest.get, added)) == after - before
        )
        assert similarity == (
            (before & after).total() / (before | after).total()
            if before or after
            else 1
        )
    widths = [width for *_, width in actual]
    assert widths[3] == SKETCH_WIDTH and widths[4] >= 16 * SKETCH_WIDTH


def test_stored_fingerprints_recover_diff_within_sketch_capacity(spark, pairs):
    df = table(spark, pairs, PAIRS_SCHEMA)
    fingerprints_df = with_fingerprint(with_fingerprint(df, "old", "old"), "new", "new")
    fingerprint_diffs = collect_sorted_rows(
        compare_fingerprints(fingerprints_df, "old", "new")
    )
    text_diffs = collect_sorted_rows(
        compare_versions(df, "old", "new").select("id", "fingerprint", "new_change.*")
    )
    for (_, old, new, *diff), (
        _,
        *fingerprints,
        removed,
        added,
        similarity,
        width,
    ) in zip(fingerprint_diffs, text_diffs):
        assert [old, new] == fingerprints
        assert diff == (
            [removed, added, similarity] if width == SKETCH_WIDTH else [None] * 3
        )
        assert (old == new) == (similarity == 1) and len(old) == len(
            fingerprint_diffs[0][1]
        )


def test_treats_null_fingerprint_as_empty_and_rejects_width_mismatch(spark):
    df = table(spark, [(1, "a", None)], PAIRS_SCHEMA)
    assert collect_sorted_rows(
        compare_fingerprints(with_fingerprint(df, "old", "old"), "old", "new").select(
            "likeness"
        )
    ) == [(0,)]
    with pytest.raises(PythonException, match="one width"):
        compare_fingerprints(
            with_fingerprint(with_fingerprint(df, "old", "old"), "new", "new", 4),
            "old",
            "new",
        ).collect()


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(
            compare_versions(with_fingerprint(table(spark, [])), "text", "text")
        )
        == []
    )
