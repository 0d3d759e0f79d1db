"""Small synthetic corpora and shared Python reference implementations for the tests."""

from __future__ import annotations

import os
import random
import re
from functools import cache

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import sample_data
from tillworks.llm.bpe import BytePairCodec
from tillworks.operators.frames import small_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r",
    "one",
    "Two  words",
    "\x00 é\u00a0ü 😀\u2028x",
    "a " * 300,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "size",
    "count",
    "spans",
    "row",
    "place",
    "0",
    "_match",
    "a.b`c",
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return small_frame(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(result: list) -> None:
    assert result and all(
        row[name] == name for row in result for name in CONFLICTING_COLUMNS
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random numbered words separated by mixed whitespace."""
    separators = [" "] * 8 + ["\n", " \t"]
    return "".join(
        f"wö{rng.randrange(vocab_size)}{rng.choice(separators)}" for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = split_words(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = split_words(
            generate_text(rng, rng.randrange(2))
        )
    return " ".join(words)


def generate_overlapping_texts(seed: int, vocab_size: int) -> list[str | None]:
    """Generate a corpus for deduplication tests.

    Includes exact duplicates, near-duplicate chains, shared passages, periodic text and edge cases.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 45, vocab_size)
    texts = [generate_text(rng, rng.randrange(1, 120), vocab_size) for _ in range(25)]
    for _ in range(60):
        texts.append(make_near_duplicate(rng, rng.choice(texts), rng.randrange(4)))
    for _ in range(30):
        texts.append(
            generate_text(rng, rng.randrange(25))
            + passage
            + generate_text(rng, rng.randrange(5))
        )
    texts += [
        generate_text(rng, period) * (70 // period + 1)
        for period in (2, 7, 18, 19, 20, 21, 40)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0].upper()]
    rng.shuffle(texts)
    return texts


def read_sample_table(name: str) -> list[dict]:
    return pq.read_table(
        os.path.join(sample_data("sf0.01"), f"{name}.parquet")
    ).to_pylist()


def run_sample_query(query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_data('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    return sorted(connection.sql(query).fetchall())


@cache
def codec() -> BytePairCodec:
    return BytePairCodec.from_file()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
