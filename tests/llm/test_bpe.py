"""Tests for byte-level BPE, using the tokenizers library as the reference."""

from __future__ import annotations

import random
import string
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    codec,
    create_documents_df,
    reference_token_ids,
    library_tokenizer,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import rows, sample_data, sorted_rows
from tillworks.llm.bpe import BytePairCodec, decode_tokens, encode_text
from tillworks.llm.queries import token_round_trip


def assert_matches_reference_tokenizer(texts):
    ids, offsets = codec().encode(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        assert ids[start:stop].tolist() == reference_token_ids(text), repr(text[:80])
    assert codec().decode(ids, offsets).to_pylist() == texts


def test_random_mixes_of_whitespace_contractions_and_special_tokens():
    rng = random.Random(3)
    fragments = [
        *"   ''\n\t\r\x1c\x85\xa0\u2003stmdlS1²é漢😀!.\x00",
        "re",
        "ve",
        "ll",
        "aaa",
        "===",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|endof", "text|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert_matches_reference_tokenizer(texts)


def test_unicode_code_points_match_reference():
    code_points = [code for code in range(0x32400) if not 0xD800 <= code < 0xE000]
    blocks = (
        code_points[start : start + 500] for start in range(0, len(code_points), 500)
    )
    assert_matches_reference_tokenizer(
        ["".join(f"{chr(code)}'s" for code in block) for block in blocks]
    )


@pytest.mark.parametrize("texts", [[""], ["", ""], ["a"], [" "], ["'"]])
def test_tiny_batches(texts):
    assert_matches_reference_tokenizer(texts)


def test_very_long_words_and_overlapping_pairs():
    long_word = "".join(random.Random(4).choices(string.ascii_lowercase, k=200_000))
    runs = [char * length for char in "a0= \n" for length in (*range(1, 40), 100_001)]
    assert_matches_reference_tokenizer([long_word, *runs, "ab" * 999])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8():
    ids = np.array([*random.Random(5).choices(range(300), k=500), 50256, 70_000])
    expected = library_tokenizer().decode(ids.tolist(), skip_special_tokens=False)
    assert codec().decode(ids, np.array([0, len(ids)])).to_pylist() == [expected]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file("word_bpe_49k.json")


def test_column_functions_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a long text " * 100_000]
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts])
    )
    ids = encode_text(col("text"), codec())
    actual = rows(docs.select("text", ids, decode_tokens(ids, codec())))
    assert len(actual) == len(texts)
    assert all(row[1:] == (reference_token_ids(row[0]), row[0] or "") for row in actual)
    assert create_documents_df(spark, []).select(ids).isEmpty()
    ids_df = spark.sql("SELECT explode(array(NULL, array(64, NULL, -1))) AS ids")
    assert rows(ids_df.select(decode_tokens(col("ids"), codec()))) == [("",), ("a",)]


def test_sample_documents_round_trip(spark):
    expected = []
    for row in read_sample_table("documents"):
        ids = reference_token_ids(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted_rows(token_round_trip(spark, sample_data("sf0.01"))) == sorted(
        expected
    )
