"""Pack tokenized documents into training sequences without splitting documents that fit in one.

Packing starts with the reduction of Martello and Toth, "Lower Bounds and Reduction Procedures for
the Bin Packing Problem" (1990). It fixes sequences of up to three pieces that dominate every other
placement of their largest piece, and so belong to an optimal packing. Best-fit decreasing then
places the rest. Pieces are hash-partitioned into shards of bounded size, which are packed in
parallel using only their lengths. Each shard has thousands of sequences, so sharding wastes
negligible space.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillworks.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from tillworks.llm.bpe import BATCH_BYTES, BytePairCodec, sanitize_text
from tillworks.llm.documents import unused_prefix, with_lookup
from tillworks.storage.scratch import materialize


def split_into_pieces(
    docs: DataFrame, codec: BytePairCodec, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Each output row has ``doc_id``, the ``piece`` index, the ``start`` and ``length`` of its tokens,
    and their ``ids`` as little-endian uint32 values. Every piece except a document's first has
    ``max_tokens`` tokens. Null or empty text yields only the end token. Each input row is treated
    as a document, even if its id is null or duplicated; other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            ids, offsets = codec.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            n_full_pieces, remainder = np.divmod(
                np.diff(offsets).astype(np.int64), max_tokens
            )
            rows = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
            piece_index = concat_ranges(np.zeros_like(remainder), n_full_pieces + 1)
            length = np.where(piece_index == 0, remainder[rows] + 1, max_tokens)
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_index.astype(np.int32),
                "start": remainder[rows] + 1 + piece_index * max_tokens - length,
                "length": length,
                "ids": to_binary_array(
                    ids, ids.itemsize * sizes_to_offsets(length)
                ).cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text(col("text")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, max_tokens: int = 2048, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Offsets start at 0 and are contiguous. Every row is placed, including duplicates, and pieces of
    equal length are interchangeable. Rows whose length is null or outside 1 to ``max_tokens`` get
    nulls instead. Empty input returns an empty result; other columns pass through.
    """
    row_id_col = unused_prefix(pieces) + "row_no"
    pieces = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    n_shards = pieces.count() // pieces_per_shard + 1
    lengths = pieces.select(col(row_id_col).alias("row_no"), col("length").cast("long"))
    placements = (
        lengths.where(col("length").between(1, max_tokens))
        .groupBy(pmod(xxhash64("row_no"), lit(n_shards)))
        .applyInArrow(
            lambda shard: _pack_shard(shard, max_tokens),
            "row_no long, sequence_id long, offset long",
        )
    )
    return with_lookup(
        pieces, [col(row_id_col)], placements, lambda placement: placement
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and collect its pieces' ``doc_ids`` and ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def reduce_by_dominance(
    lengths: Iterable[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return bins that belong to an optimal packing, and the remaining lengths sorted ascending."""
    remaining, fixed_bins = sorted(lengths), []
    counts = np.bincount(np.array(remaining, np.int64), minlength=capacity + 1)
    previous_count = None
    while len(remaining) != previous_count:
        previous_count = len(remaining)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                _remove_lengths(remaining, counts, [length])
                dominant_lengths = _find_dominant_lengths(
                    remaining, counts, capacity - length
                )
                if dominant_lengths is None:
                    insort(remaining, length)
                    counts[length] += 1
                    break
                _remove_lengths(remaining, counts, dominant_lengths)
                fixed_bins.append([length, *dominant_lengths])
    return fixed_bins, remaining


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def _remove_lengths(
    remaining: list[int], counts: np.ndarray, lengths: list[int]
) -> None:
    for length in lengths:
        del remaining[bisect_right(remaining, length) - 1]
        counts[length] -= 1


def _find_dominant_lengths(
    remaining: list[int], counts: np.ndarray, free_space: int
) -> list[int] | None:
    """Return up to two lengths that dominate all other ways to fill the space; None if unknown."""
    n_fitting = bisect_right(remaining, free_space)
    if n_fitting == 0:
        return []
    largest = remaining[n_fitting - 1]
    if (
        largest == free_space
        or n_fitting == 1
        or remaining[0] + remaining[1] > free_space
    ):
        return [largest]
    if n_fitting > 2 and sum(remaining[:3]) <= free_space:
        return None

    # At most two pieces fit. Pair each length with the largest equal or shorter one that still fits.
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(counts[: free_space + 1], 2)
    )
    n_candidates = np.minimum(
        np.searchsorted(lengths, free_space - lengths, "right"), np.arange(len(lengths))
    )
    longer = lengths[n_candidates > 0]
    shorter = lengths[n_candidates[n_candidates > 0] - 1]
    if (longer + shorter).max() <= largest:
        return [largest]
    if longer[-1] == largest and shorter[-1] == shorter.max():
        return [largest, int(shorter[-1])]
    return None


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack one shard, using the ``row_no`` of each sequence's first piece as its id."""
    shard = shard.sort_by([("length", "ascending"), ("row_no", "ascending")])
    fixed_bins, remaining = reduce_by_dominance(shard["length"].to_pylist(), capacity)
    bins = fixed_bins + best_fit_decreasing(remaining, capacity)
    lengths = np.concatenate(bins)
    sizes = np.array([len(pieces) for pieces in bins])
    row_ids = np.empty(len(lengths), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = shard["row_no"].to_numpy()
    first_indices = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    starts = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "row_no": row_ids,
            "sequence_id": row_ids[first_indices],
            "offset": starts - starts[first_indices],
        }
    )
