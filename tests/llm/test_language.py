"""Tests for language identification, using a reference PPM coder and held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sample_data
from tillworks.llm import language
from tillworks.llm.language import identify_languages, train_language_model
from tillworks.llm.queries import language_predictions
from tillworks.operators.frames import small_frame

TRAINING_ROWS = [
    ("en", "the cat sat on the mat and the dog ate the hat"),
    ("en", "that is the thing"),
    ("en", "that is the thing"),
    ("de", "die Katze saß auf der Matte und der Hund fraß die Mütze"),
    ("de", ""),
    ("de", None),
    ("fr", None),
    (None, "zzz"),
]


def train_model(spark, training_rows=TRAINING_ROWS, **options):
    return train_language_model(
        small_frame(spark, training_rows, "lang string, text string"), **options
    )


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length of ``text`` in bits using byte-level PPM method C with exclusion.

    The context before the start of each text is padded with 0xFF bytes.
    """
    context_counts = defaultdict(Counter)
    for sample in training_texts:
        data = b"\xff" * order + sample.encode()
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts[data[pos - length : pos]]
                for length in range(order, -1, -1)
            ),
        ):
            total = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[data[pos]] or len(counts)))
            if counts[data[pos]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_block_boundaries(
    spark, monkeypatch, order
):
    model = train_model(spark, order=order)
    monkeypatch.setattr(language, "_BLOCK_BYTES", 7)
    texts = [
        "",
        "the hat",
        "",
        "der Hut 😀 saß",
        "\x00q",
        "the cat sat on the mat" * 3,
        "",
    ]
    samples_by_lang = {
        name: [text for lang, text in TRAINING_ROWS if lang == name and text]
        for name in ("de", "en")
    }
    assert list(model.trees) == list(samples_by_lang)
    expected = [
        [
            reference_ppm_bits(samples, text, order)
            for samples in samples_by_lang.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    for tree in train_model(spark, max_grams=80).trees.values():
        assert 0 < sum(len(level.grams) for level in tree.levels) <= 40
        for context in (b"the", b" de", b"xyz"):
            ngrams = 256 * int.from_bytes(context, "big") + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        *[(None, "die Mütze")] * 2,
        (5, "the cat " * 700_000),
    ]
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, input_rows)),
        train_model(spark),
    )
    predictions = predictions.drop("text").orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "de",
        "de",
        "und",
        "und",
        "und",
        "en",
    ]
    assert [round(row.score) for row in predictions] == [1, 1, 0, 0, 0, 1]
    assert_conflicting_columns_preserved(predictions)


def test_ties_and_empty_tables(spark):
    docs = create_documents_df(spark, [(1, "same")])
    tied_prediction = identify_languages(
        docs, train_model(spark, [("b", "same"), ("a", "same")])
    ).first()
    assert (tied_prediction.lang_pred, tied_prediction.score) == ("a", 0.5)
    assert identify_languages(docs, train_model(spark, [])).first()[2:] == (
        "und",
        0.0,
        None,
    )
    assert identify_languages(
        create_documents_df(spark, []), train_model(spark)
    ).isEmpty()


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_table("documents")}
    held_out = (
        language_predictions(spark, sample_data("sf0.01")).where("held_out").collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
