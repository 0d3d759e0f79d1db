"""Tests that decoding the difference of two sketches recovers exactly the changed paragraphs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import sorted_rows
from tillworks.llm.fingerprints import compare_versions, fingerprint, format_fingerprint
from tillworks.operators.frames import small_frame

SPARK_HASH_SEED = 42


def expected_digests(text):
    lines = (line.encode() for line in (text or "").split("\n"))
    digests = (
        xxhash.xxh64_digest(line, SPARK_HASH_SEED) for line in lines if line.strip()
    )
    return {int.from_bytes(digest, "big", signed=True) for digest in digests}


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_text_pairs(spark, pairs):
    versions_df = with_conflicting_columns(
        small_frame(spark, pairs, "old string, new string")
    )
    return compare_versions(versions_df, "old", "new").collect()


def test_diff_matches_exact_set_difference(spark):
    rng = random.Random(6)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] * 2
    for size in range(1, 200):
        pairs.append(
            tuple(make_paragraphs(rng.choices(range(size), k=size)) for _ in range(2))
        )
    actual = compare_text_pairs(spark, pairs)
    assert len(actual) == len(pairs)
    for row in actual:
        old, new = expected_digests(row.old), expected_digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert_conflicting_columns_preserved(actual)


def test_sketch_size_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(20_000))
    small_diff, large_diff = compare_text_pairs(
        spark,
        [
            (long_text, make_paragraphs(range(1, 20_001))),
            (long_text, make_paragraphs(range(9_000))),
        ],
    )
    assert (small_diff.n_cells, len(small_diff.removed), len(small_diff.added)) == (
        24,
        1,
        1,
    )
    assert 11_000 == len(large_diff.removed) < large_diff.n_cells < 6 * 11_000


def test_equal_texts_have_equal_fingerprints(spark):
    docs = create_documents_df(
        spark, list(enumerate(["a\nb", "a\nb", "a\nc", "", None]))
    )
    fingerprints_df = docs.select(
        "doc_id", format_fingerprint(fingerprint(col("text")))
    )
    original, duplicate, different, empty, null = (
        text for _, text in sorted_rows(fingerprints_df)
    )
    assert original == duplicate != different
    assert empty == null == "-"


def test_empty_table(spark):
    assert compare_text_pairs(spark, []) == []
