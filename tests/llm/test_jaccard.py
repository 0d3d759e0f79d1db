"""Tests for the token-group Jaccard join, using a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, lower

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_near_duplicate,
    generate_overlapping_texts,
    generate_text,
    run_sample_query,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_data, sorted_rows
from tillworks.llm import jaccard
from tillworks.llm.jaccard import drop_near_duplicates, link_near_duplicates
from tillworks.llm.queries import near_duplicate_components
from tillworks.llm.statements import NEAR_DUPLICATE_COMPONENTS
from tillworks.llm.token_groups import open_groups


def brute_force_components(texts, n_words, similarity):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - n_words + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + n_words]) for i in starts})
    threshold = Fraction(str(similarity))
    neighbors = [
        {
            doc_id
            for doc_id, other in enumerate(shingle_sets)
            if shingles and len(shingles & other) >= threshold * len(shingles | other)
        }
        for shingles in shingle_sets
    ]
    results = []
    for doc_id, shingles in enumerate(shingle_sets):
        component = {doc_id}
        while frontier := set().union(*(neighbors[i] for i in component)) - component:
            component |= frontier
        results.append(
            (doc_id, len(shingles), min(component), len(neighbors[doc_id] - {doc_id}))
        )
    return results


@pytest.mark.parametrize(
    ("n_words", "similarity", "vocabulary", "group_tokens"),
    [(3, 0.9, 5000, 100_000), (5, 0.8, 5000, 700), (2, 0.5, 6, 1500), (1, 1.0, 3, 1)],
)
@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force(
    spark, n_words, similarity, vocabulary, group_tokens, count_links
):
    rng = random.Random(n_words)
    original = generate_text(rng, 90)
    texts = generate_overlapping_texts(n_words, vocabulary)
    texts += [make_near_duplicate(rng, original, rng.randrange(5)) for _ in range(80)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    linked_df = link_near_duplicates(
        docs, n_words, similarity, count_links, group_tokens
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_components(texts, n_words, similarity)
    ]
    assert sorted_rows(linked_df.drop("text", "is_first")) == expected


def test_counts_near_duplicate_links_without_expanding_groups(spark, monkeypatch):
    rng, expanded_pair_counts = random.Random(8), []
    original = generate_text(rng, 200)
    texts = [f"{original} copy{i // 2}" for i in range(3000)]

    def open_groups_spy(groups, pairs, threshold):
        expanded_pair_counts.append(pairs.count())
        return open_groups(groups, pairs, threshold)

    monkeypatch.setattr(jaccard, "open_groups", open_groups_spy)
    linked_df = link_near_duplicates(
        create_documents_df(spark, list(enumerate(texts))), group_tokens=5000
    )
    assert sorted_rows(linked_df.groupBy("component_id", "n_links").count()) == [
        (0, 2999, 3000)
    ]
    assert expanded_pair_counts == [0]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(7)
    long_text = generate_text(rng, 150_000)
    texts = ["a b c d e f g h i", "A b c d e f g h i j", "a b c d e f g h"]
    texts += [long_text, long_text + "x", long_text + " ".join(map(str, range(1000)))]
    linked_df = link_near_duplicates(
        create_documents_df(spark, list(enumerate(texts))), 1, 0.9
    )
    assert [
        row[1] for row in sorted_rows(linked_df.select("doc_id", "component_id"))
    ] == [0, 0, 2, 3, 3, 5]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    input_rows = [
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (None, "c"),
        (None, "C"),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, input_rows)).withColumn(
        "is_first", lit(False)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduplicated_df.collect())
    expected = [(None, "c"), (4, "a"), (4, "b"), (5, None), (6, "")]
    assert sorted_rows(deduplicated_df.select("doc_id", lower("text"))) == expected
    linked_df = (
        link_near_duplicates(docs)
        .where("text = 'a'")
        .select("doc_id", "component_id", "n_links")
    )
    assert sorted_rows(linked_df) == [(None, 4, 2), (4, 4, 2), (4, 4, 2)]


def test_empty_table(spark):
    assert link_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_reference_sql(spark):
    components_df = near_duplicate_components(spark, sample_data("sf0.01"))
    assert sorted_rows(components_df) == run_sample_query(NEAR_DUPLICATE_COMPONENTS)
