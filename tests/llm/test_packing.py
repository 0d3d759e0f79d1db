"""Tests for sequence packing.

Dominance reduction is checked against exhaustive search, and packed sequences against the
tokenizers library.
"""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import combinations

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    codec,
    create_documents_df,
    reference_token_ids,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import sample_data, sorted_rows
from tillworks.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
    reduce_by_dominance,
)
from tillworks.llm.queries import packed_pieces
from tillworks.operators.frames import small_frame


@cache
def fewest_bins(lengths, capacity):
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    return 1 + min(
        fewest_bins(
            tuple(length for i, length in enumerate(rest) if i not in subset), capacity
        )
        for size in range(len(rest) + 1)
        for subset in combinations(range(len(rest)), size)
        if first + sum(rest[i] for i in subset) <= capacity
    )


def expected_pieces(doc_id, text, max_tokens):
    ids = np.array([*reference_token_ids(text), 0], "<u4")
    stops = range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)
    for piece_index, stop in enumerate(stops):
        start = max(stop - max_tokens, 0)
        yield doc_id, piece_index, start, stop - start, ids[start:stop].tobytes()


def collect_sequences(packed_rows, max_tokens):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        assert row.offset + row.length <= max_tokens
        sequences[row.sequence_id].append(row)
    return sequences


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, bin_item_counts = random.Random(11), set()
    for _ in range(3000):
        min_length = rng.randint(1, 9)
        lengths = sorted(rng.randint(min_length, 22) for _ in range(rng.randrange(9)))
        fixed_bins, remaining = reduce_by_dominance(lengths, 30)
        assert sorted(sum(fixed_bins, remaining)) == lengths and all(
            sum(items) <= 30 for items in fixed_bins
        )
        assert len(fixed_bins) + fewest_bins(tuple(remaining), 30) == fewest_bins(
            tuple(lengths), 30
        )
        bin_item_counts |= set(map(len, fixed_bins))
    assert bin_item_counts == {1, 2, 3}


def test_best_fit_selects_fullest_bin():
    assert best_fit_decreasing([1, 4, 5, 7], 10) == [[7], [5, 4, 1]]


def test_splits_packs_and_assembles_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (14, 15, 16, 31, 32, 20_000)),
    ]
    input_rows = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    pieces_df = split_into_pieces(
        with_conflicting_columns(create_documents_df(spark, input_rows)), codec(), 16
    )
    assert sorted_rows(pieces_df) == [
        piece for row in input_rows for piece in expected_pieces(*row, 16)
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 16, pieces_per_shard=100
    )
    assert sorted_rows(packed_df.select(*pieces_df.columns)) == sorted_rows(pieces_df)
    assert_conflicting_columns_preserved(packed_df.collect())
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in collect_sequences(packed_df.collect(), 16).items()
    }


def test_handles_invalid_lengths_and_empty_tables(spark):
    pieces_df = small_frame(spark, [(None,), (0,), (8,), (9,)], "length int")
    packed_df = pack_pieces(pieces_df, 8).select("length", "offset")
    assert sorted_rows(packed_df) == [(None, None), (0, None), (8, 0), (9, None)]
    assert pack_pieces(
        split_into_pieces(create_documents_df(spark, []), codec())
    ).isEmpty()


def test_sample_documents_pack_near_optimally(spark):
    actual = packed_pieces(spark, sample_data("sf0.01")).collect()
    assert sorted(row[:5] for row in actual) == sorted(
        (*piece, zlib.crc32(ids))
        for row in read_sample_table("documents")
        for *piece, ids in expected_pieces(row["doc_id"], row["text"], 2048)
    )
    assert (
        len(collect_sequences(actual, 2048))
        <= 1.01 * sum(row.length for row in actual) / 2048
    )
