"""Integration tests for the five-stage corpus pipeline."""

from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.support import (
    make_near_duplicate,
    library_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.metrics import collect_operator_metrics
from tests.support import sample_data, sorted_rows
from tillworks.llm.chat import expand_replies
from tillworks.llm.fingerprints import compare_versions
from tillworks.llm.quality import text_metrics
from tillworks.operators.frames import small_frame
from tillworks.storage.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_documents_and_preserves_schema(spark):
    rng = random.Random(12)
    first, second, third, passage = (
        generate_text(rng, size) for size in (200, 90, 70, 60)
    )
    input_rows = [
        *[(1, first + passage, "xx", "a", None)] * 2,
        (2, make_near_duplicate(rng, first + passage, 1), "xx", "a", 0),
        (3, second + passage, None, None, 0),
        (None, third, "xx", "a", 0),
        (5, "too short", "xx", "a", 0),
        (6, None, None, None, None),
        (7, " ".join(map(str, range(60))), None, "a", 0),
        (8, " ".join(chr(0x4E00 + 37 * i) * 3 for i in range(60)), None, "a", 0),
    ]
    docs = with_conflicting_columns(small_frame(spark, input_rows, DOCUMENT_SCHEMA))
    docs = docs.withColumns({name: lit("own") for name in ("kept", "score", "n_words")})
    expected_ids_by_stage = [
        [None, 1, 1, 2, 3, 7, 8],
        [None, 1, 1, 2, 3],
        [None, 1, 3],
        [None, 1, 3],
    ]
    for (_, stage), ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        actual = sorted_rows(docs.select("doc_id", "kept", "score", "n_words", "0"))
        assert actual == [(doc_id, "own", "own", "own", "0") for doc_id in ids]
    expected_texts = {None: third, 1: first + passage, 3: second}
    assert sorted_rows(docs.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    pieces = corpus_pipeline.pack_into_sequences(spark, docs, "").collect()
    ids = {row.doc_id: np.frombuffer(row.ids, "<u4")[:-1].tolist() for row in pieces}
    assert {
        doc_id: library_tokenizer().decode(token_ids)
        for doc_id, token_ids in ids.items()
    } == expected_texts


def test_passage_deduplication_avoids_sorting_one_row_per_window(spark):
    shared_text = generate_text(random.Random(13), 30_000)
    docs = small_frame(
        spark,
        [(n, f"{n} {shared_text}", "xx", "a", 0) for n in (1, 2)],
        DOCUMENT_SCHEMA,
    )
    stage = partial(corpus_pipeline.cut_repeated_passages, spark, docs, "")
    assert sum(collect_operator_metrics(stage, "SortAggregate", "numOutputRows")) < 100
    assert sorted_rows(stage().select("doc_id", "text")) == [
        (1, f"1 {shared_text}"),
        (2, "2 "),
    ]


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs = small_frame(
        spark, [(1, "words", None, "a", 5), (2, "12", None, "a", 2)], DOCUMENT_SCHEMA
    )
    assert sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_table(spark, stage):
    assert stage(spark, small_frame(spark, [], DOCUMENT_SCHEMA), "").isEmpty()


def test_pipeline_retains_most_sample_documents(spark):
    sf_dir = sample_data("sf0.001")
    packed_doc_count = (
        corpus_pipeline.run(spark, sf_dir).select("doc_id").distinct().count()
    )
    assert (
        0.6
        < packed_doc_count / spark.read.parquet(f"{sf_dir}/documents.parquet").count()
        < 0.95
    )


def test_chat_fingerprints_and_quality_metrics_use_no_python_udfs(spark):
    turns_df = spark.read.parquet(f"{sample_data('sf0.001')}/conversations.parquet")
    metrics_df = turns_df.select(text_metrics(col("text")))
    for result_df in (
        expand_replies(turns_df),
        compare_versions(turns_df, "role", "text"),
        metrics_df,
    ):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
