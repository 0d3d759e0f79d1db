"""Compare level-wise window doubling with a brute-force lookup of every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_near_duplicate,
    generate_overlapping_texts,
    generate_text,
    run_sample_query,
    with_conflicting_columns,
    split_words,
)
from tests.metrics import collect_operator_metrics
from tests.support import sample_data, sorted_rows
from tillworks.llm.queries import repeated_passage_removals
from tillworks.llm.repeats import repeated_runs
from tillworks.llm.statements import REPEATED_PASSAGE_REMOVALS
from tillworks.llm.substrings import remove_repeated_passages


def brute_force_passage_removals(texts, window):
    seen = set()
    for text in texts:
        words, removed = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        yield [word for i, word in enumerate(words) if i not in removed], sorted(
            removed
        )


@pytest.mark.parametrize(
    ("window", "first_length", "vocabulary"),
    [(20, 5, 5000), (20, 5, 2), (7, 1, 4), (3, 5, 30)],
)
def test_matches_brute_force(spark, window, first_length, vocabulary):
    texts = generate_overlapping_texts(window, vocabulary)
    result = remove_repeated_passages(
        create_documents_df(spark, list(enumerate(texts))), window, first_length
    )
    result = result.orderBy("doc_id").collect()
    for row, text, (kept_words, removed) in zip(
        result, texts, brute_force_passage_removals(texts, window), strict=True
    ):
        assert split_words(row.text) == kept_words and (removed or row.text == text)
        assert [i for span in row.removed_spans for i in range(*span)] == removed
        assert (row.n_words, row.n_removed) == (len(split_words(text)), len(removed))


def test_null_and_duplicate_ids(spark):
    input_rows = [
        (None, "x\ty a b c\nz"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "p q r"),
        (2, "p  q r"),
    ]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, input_rows)), window=3
    )
    assert_conflicting_columns_preserved(result_df.collect())
    assert sorted_rows(result_df.select("doc_id", "n_removed")) == [
        (None, 3),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 3),
    ]
    assert result_df.where("doc_id IS NULL").first().text == "x\ty z"


def test_removes_passage_at_end_of_long_text(spark):
    rng = random.Random(9)
    passage = " ".join(map(str, range(25)))
    docs_df = create_documents_df(
        spark,
        [(1, passage), (2, generate_text(rng, 400_000) + "x" * 10**6 + " " + passage)],
    )
    assert sorted_rows(remove_repeated_passages(docs_df).select("n_removed")) == [
        (0,),
        (25,),
    ]


@pytest.mark.parametrize("given", [[], [(1, None)], [(1, ""), (2, " ")]])
def test_empty_null_and_blank_input(spark, given):
    result_df = remove_repeated_passages(create_documents_df(spark, given))
    assert sorted_rows(result_df) == [(*row, 0, 0, []) for row in given]


def test_sample_documents_match_reference_sql(spark):
    result_df = repeated_passage_removals(spark, sample_data("sf0.01"))
    assert sorted_rows(result_df) == run_sample_query(REPEATED_PASSAGE_REMOVALS)


def test_does_not_shuffle_one_record_per_window(spark):
    shared_text = generate_text(random.Random(11), 40_000)
    docs_df = create_documents_df(
        spark, [(1, shared_text), (2, shared_text.replace("\n", " "))]
    )
    shuffle_counts = collect_operator_metrics(
        lambda: remove_repeated_passages(docs_df), "Exchange", "shuffleRecordsWritten"
    )
    assert sum(shuffle_counts) < 20_000
    assert sorted_rows(remove_repeated_passages(docs_df).select("n_removed")) == [
        (0,),
        (40_000,),
    ]


def test_longer_windows_scan_only_duplicate_passage_boundaries(spark, monkeypatch):
    input_sizes = []

    def spy_repeated_runs(passages_df, *args, **kwargs):
        input_sizes.append(passages_df.selectExpr("sum(octet_length(text))").first()[0])
        return repeated_runs(passages_df, *args, **kwargs)

    monkeypatch.setattr("tillworks.llm.substrings.repeated_runs", spy_repeated_runs)
    rng = random.Random(14)
    original = generate_text(rng, 5000)
    texts = [make_near_duplicate(rng, original, 2) for _ in range(6)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, list(enumerate(texts)))
    )
    full_size, *pruned_sizes = input_sizes
    assert len(pruned_sizes) == 2 and max(pruned_sizes) < full_size / 10
    expected = [kept_words for kept_words, _ in brute_force_passage_removals(texts, 20)]
    assert [
        split_words(row.text) for row in result_df.orderBy("doc_id").collect()
    ] == expected


@pytest.mark.parametrize(
    ("window", "first_length", "vocabulary"), [(20, 5, 5000), (8, 2, 3)]
)
def test_duplicate_rows_across_partitions(
    spark, monkeypatch, window, first_length, vocabulary
):
    # Large inputs are not repartitioned by document, so duplicate rows may be in any partition.
    monkeypatch.setattr(
        "tillworks.llm.substrings.spread", lambda df, *keys: df.repartition(7)
    )
    texts = generate_overlapping_texts(15, vocabulary)
    docs_df = create_documents_df(spark, 2 * list(enumerate(texts)))
    result = (
        remove_repeated_passages(docs_df, window, first_length)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        kept_words
        for kept_words, _ in brute_force_passage_removals(texts, window)
        for _ in range(2)
    ]
    assert [split_words(row.text) for row in result] == expected


def test_digests_split_words_on_ascii_whitespace_only(spark, tmp_path):
    # Synthetic test input containing control characters.
    texts = [*EDGE_CASE_TEXTS, "\r\n a\x0bb\x0c\tc\x1c\x1fd\x85e\x08\x0e \n"]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = repeated_passage_removals(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.kept_sha256 for row in result] == [
        hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        for kept_words, _ in brute_force_passage_removals(texts, 20)
    ]
