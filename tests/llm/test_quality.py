"""Tests for quality metrics (against a pure Python reference) and host-level filtering."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_overlapping_texts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_data
from tillworks.llm.quality import estimate_prior, evaluate_document_quality
from tillworks.llm.queries import quality_verdicts
from tillworks.operators.frames import small_frame

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def create_source_documents_df(spark, input_rows):
    return small_frame(spark, input_rows, "doc_id long, text string, source string")


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    ]


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *generate_overlapping_texts(1, 4),
        "a#\n \na#\n \na# \n<*>",
        generate_text(random.Random(1), 200_000, 90),
    ]
    docs = with_conflicting_columns(
        create_source_documents_df(spark, [(None, text, None) for text in texts])
    )
    actual = evaluate_document_quality(
        docs.withColumn("KEPT", lit("replaced"))
    ).collect()
    assert Counter(row.text for row in actual) == Counter(texts)
    for row in actual:
        assert [row[name] for name in METRIC_COLUMNS] == expected_metrics(row.text)
        assert (row.host_failure_rate, row.kept) == (None, not row.rules_failed)
    assert_conflicting_columns_preserved(actual)


def test_drops_good_pages_from_low_quality_hosts_unless_sample_is_small(spark):
    rng = random.Random(2)
    page_counts_by_host = {f"good{i}": (i % 4, 20) for i in range(20)} | {
        "bad": (45, 5),
        "small": (2, 1),
    }
    pages = [
        (text, host)
        for host, (n_bad, n_good) in page_counts_by_host.items()
        for text in ["short"] * n_bad + [generate_text(rng, 50) for _ in range(n_good)]
    ]
    input_rows = [(i, *page) for i, page in enumerate(pages)]
    actual = (
        evaluate_document_quality(
            create_source_documents_df(spark, input_rows + [input_rows[-2]] * 50)
        )
        .where("n_words = 50")
        .collect()
    )
    assert {row.source for row in actual if not row.kept} == {"bad"}
    assert not any(row.kept for row in actual if row.source == "bad")
    assert [row.host_failure_rate < 0.5 for row in actual if row.source == "small"] == [
        True
    ]


def test_estimate_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(20, 200, 4000)
    failures = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = small_frame(
        spark, zip(failures, doc_counts, strict=True), "failures long, documents long"
    )
    prior = estimate_prior(hosts_df)
    assert (prior.rate, prior.weight) == pytest.approx((0.2, 10), rel=0.1)


def test_empty_table(spark):
    assert evaluate_document_quality(create_source_documents_df(spark, [])).isEmpty()


def test_sample_documents_labelled_good_are_kept(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_table("documents")}
    good_doc_ids = {
        row["doc_id"] for row in read_sample_table("labels") if row["quality"]
    }
    actual = quality_verdicts(spark, sample_data("sf0.01")).collect()
    assert len(actual) == len(texts)
    assert all(
        [row[name] for name in METRIC_COLUMNS] == expected_metrics(texts[row.doc_id])
        for row in actual
    )
    assert all(
        row.kept != row.base_failed for row in actual if row.doc_id in good_doc_ids
    )
