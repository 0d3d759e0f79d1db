"""Compare bucket-pointer refinement with a plain sort, and byte removal with brute force."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.metrics import collect_operator_metrics
from tests.support import sample_data, sorted_rows
from tillworks.llm.queries import repeated_byte_removals
from tillworks.llm.suffixes import remove_repeated_bytes, sort_suffixes


def brute_force_byte_removals(texts, length):
    """Yield (byte count, removed byte count, removed span count, kept bytes) for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[i : i + length]) for text in texts for i in range(len(text))
    )
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removed[i : i + length] = True
        n_spans = np.count_nonzero(np.diff(removed, prepend=False) & removed)
        yield len(text), removed.sum(), n_spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


def assert_matches_brute_force(docs_df, length, **options):
    result = remove_repeated_bytes(docs_df, length, **options).collect()
    assert len(result) == docs_df.count()
    actual = [
        (row.n_bytes, row.n_removed, len(row.removed_spans), row.kept_bytes)
        for row in result
    ]
    assert actual == list(
        brute_force_byte_removals([row.text for row in result], length)
    )
    return result


@pytest.mark.parametrize("depth", [1, 8, 9, 50, 400])
@pytest.mark.parametrize("alphabet", [b"a", b"\x00a", b"abcdefg"])
def test_suffixes_are_sorted_and_bucketed(depth, alphabet):
    text = bytes(random.Random(depth).choices(alphabet, k=450)) * 2
    suffixes, pointers = sort_suffixes(np.frombuffer(text, np.uint8), depth)
    offsets = [i for i in suffixes if i + depth <= len(text)]
    prefixes = [text[i : i + depth] for i in offsets]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    assert len(set(zip(prefixes, pointers[offsets], strict=True))) == len(set(prefixes))
    assert len(set(pointers[offsets])) == len(set(prefixes))


@pytest.mark.parametrize(
    ("length", "vocabulary", "excerpts_per_shard"),
    [(200, 5000, 2048), (200, 5000, 2), (200, 2, 5), (37, 3, 1), (1, 9, 50)],
)
def test_matches_brute_force(spark, length, vocabulary, excerpts_per_shard):
    texts = generate_overlapping_texts(length, vocabulary) + [
        "x" * 200,
        "y" * 201,
        "uv" * 100 + "u",
        "ok" * 101,
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    assert_matches_brute_force(docs_df, length, excerpts_per_shard=excerpts_per_shard)


def test_null_ids_duplicate_rows_and_long_texts(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(10)
    text = generate_text(rng, 40)
    long_text = generate_text(rng, 40_000)
    input_rows = [
        (1, text),
        (1, text),
        (1, long_text),
        (None, long_text[60_000:130_000]),
        (None, "z" * 150_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    assert_conflicting_columns_preserved(assert_matches_brute_force(docs_df, 200))


@pytest.mark.parametrize("given", [[], [(1, None), (2, "")]])
def test_empty_and_null_input(spark, given):
    assert_matches_brute_force(create_documents_df(spark, given), 200)


def test_sample_documents_match_brute_force(spark):
    sample = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_table("documents")
    )
    expected = brute_force_byte_removals([text for _, text in sample], 200)
    assert sorted_rows(repeated_byte_removals(spark, sample_data("sf0.01"))) == [
        (doc_id, *counts, sha256(kept_bytes).hexdigest())
        for (doc_id, _), (*counts, kept_bytes) in zip(sample, expected, strict=True)
    ]


def test_near_duplicates_are_not_exploded_per_suffix(spark):
    text = generate_text(random.Random(12), 80)
    docs_df = create_documents_df(
        spark, [(i, f"{text[:i]}<{i}>{text[i:]}") for i in range(len(text))]
    )
    job = partial(remove_repeated_bytes, docs_df, excerpts_per_shard=128)
    assert sum(collect_operator_metrics(job, "Generate", "numOutputRows")) < 30 * len(
        text
    )
    assert_matches_brute_force(docs_df, 200, excerpts_per_shard=128)
