"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

Suffixes are first bucketed by their leading bytes, and each has a pointer to its bucket. A bucket
is refined by sorting its suffixes on the pointers of the suffixes a fixed offset ahead. The next
refinement uses the updated pointers, which doubles the sort depth. See Schürmann and
Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).

The suffix array of a corpus is too large for one task, so it is built in shards. The shard key of a
suffix is its anchor: the short substring with the minimum hash within its leading bytes. Suffixes
with the same prefix are therefore colocated. Adjacent suffixes usually share an anchor and are
shuffled together as one excerpt of the text. Most anchors occur only once and need no shard at all.

The excerpts of a hot anchor are salted across several shards. Each of those forwards its distinct
excerpts to up to two more search passes, which use progressively longer anchors to separate them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tillworks.llm.arrays import (
    change_mask,
    span_mask,
    doubling_steps,
    flatten_bytes,
    flatten_spans,
    mix64,
    uint64_windows,
    sizes_to_offsets,
    concat_ranges,
    positions_to_rows,
    find_runs,
    to_span_lists,
    rebatch_by_text_size,
    slice_texts,
    rebatch_by_group,
    rolling_hashes,
    rolling_min,
    window_start_mask,
    remove_spans,
)
from tillworks.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    SPANS_TYPE,
    select_keyed_texts,
    text_or_empty,
    with_document_lookup,
)
from tillworks.operators.frames import join_skewed_lookup, spread, union_all
from tillworks.storage.scratch import materialize, materialized

_QGRAM_BYTES = 8
_ANCHOR_BYTES = 48
_SUFFIXES_PER_EXCERPT = 512
_SCAN_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 16
_REMOVAL_BATCH_BYTES = 1 << 20
# A text is a document or part of one; ``origin`` is its byte offset within the document.
_TEXT_KEY = [*DOC_KEY, "origin"]


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, excerpts_per_shard: int = 2048
) -> DataFrame:
    """Find every sequence of ``length`` UTF-8 bytes in ``text`` that also occurs anywhere else.

    Adds ``kept_bytes`` (the text without those sequences), ``n_bytes``, ``n_removed`` and the
    maximal ``removed_spans``. All occurrences are removed, including overlapping ones, and a span
    may split a multi-byte character. Matches never cross document boundaries.
    ``excerpts_per_shard`` limits how much a task sorts at once and does not affect the result.

    Null texts are treated as empty, and long texts are not truncated. Ids may be null or
    duplicated. A duplicate row counts as another copy of its text. Empty input returns an empty
    result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    spans = _find_repeated_spans(docs, length, excerpts_per_shard)
    return with_document_lookup(
        docs, spans, lambda lookup: _remove_byte_spans(lookup["spans"])
    )


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted to ``depth`` bytes, and the bucket pointers.

    A suffix's pointer is the index in the suffix array where its bucket begins. Two suffixes of at
    least ``depth`` bytes share a prefix of that length if and only if their pointers are equal.
    """
    q = min(_QGRAM_BYTES, depth)
    keys = uint64_windows(data) >> np.uint64(8 * (_QGRAM_BYTES - q))
    suffixes = np.argsort(keys)
    pointers = np.full(len(data) + depth, -1)
    unsorted = _split_buckets(pointers, np.arange(len(data)), suffixes, keys[suffixes])
    for offset in doubling_steps(q, depth):
        members = suffixes[unsorted]
        keys = pointers[members] * (len(data) + 1) + pointers[members + offset]
        order = np.argsort(keys, kind="stable")
        suffixes[unsorted] = members = members[order]
        unsorted = _split_buckets(pointers, unsorted, members, keys[order])
    return suffixes, pointers[: len(data)]


def _split_buckets(
    pointers: np.ndarray, positions: np.ndarray, members: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Assign a bucket to each run of equal keys and return positions in non-singleton buckets."""
    is_bucket_start = change_mask(keys)
    pointers[members] = np.maximum.accumulate(positions * is_bucket_start)
    return positions[~(is_bucket_start & np.roll(is_bucket_start, -1))]


@materialized
def _find_repeated_spans(
    docs: DataFrame, length: int, excerpts_per_shard: int
) -> DataFrame:
    """Return the byte ``spans`` to remove for each document that has any."""
    texts = select_keyed_texts(docs).withColumn("origin", lit(0).cast("long"))
    duplicate_runs = []
    for reach in (
        length - min(_ANCHOR_BYTES, (length + 1) // 2),
        length // 4,
        length // 16,
    ):
        results = materialize(_search_shards(texts, length, reach, excerpts_per_shard))
        duplicate_runs.append(results.where("text IS NULL").drop("text"))
        texts = results.where("text IS NOT NULL").selectExpr(
            *DOC_KEY, "start AS origin", "text"
        )
        if texts.isEmpty():
            break
    else:
        duplicate_runs.append(_find_cross_shard_repeats(texts, length))
    span = struct("start", (col("stop") + length - 1).alias("stop"))
    return (
        union_all(duplicate_runs)
        .groupBy(*DOC_KEY)
        .agg(collect_set(span).alias("spans"))
    )


def _search_shards(
    texts: DataFrame, length: int, reach: int, excerpts_per_shard: int
) -> DataFrame:
    """Run ``_find_repeated_suffixes`` per shard, with anchors starting within ``reach`` bytes."""
    candidates = _find_shared_anchors(
        spread(texts, *_TEXT_KEY), length, reach, excerpts_per_shard
    )
    size = col("stop") - col("start") + length - 1
    excerpts = (
        texts.withColumn("text", col("text").cast("binary"))
        .join(candidates.hint("merge"), _TEXT_KEY)
        .select(*_TEXT_KEY, "text", inline("excerpts"))
        .withColumn("text", substring("text", col("start") + 1, size))
        .withColumn("start", col("origin") + col("start"))
        .drop("origin", "stop")
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in rebatch_by_group(batches, "shard", "text", _SORT_BATCH_BYTES):
            yield _find_repeated_suffixes(shards, length)

    by_shard = excerpts.repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(
        search_partition, f"{DOC_KEY_SCHEMA}, start long, stop long, text binary"
    )


@materialized
def _find_shared_anchors(
    texts: DataFrame, length: int, reach: int, excerpts_per_shard: int
) -> DataFrame:
    """Return each text's ``excerpts`` whose anchor occurs more than once, with their shard ids.

    The excerpts of a hot anchor are salted across several shards and flagged as ``split``.
    """
    schema = f"{DOC_KEY_SCHEMA}, origin long, start long, stop long, anchor long, occurrences long"
    anchors = materialize(
        texts.mapInArrow(
            lambda batches: _compute_anchor_runs(batches, length, reach), schema
        )
    )
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), count("*").alias("excerpts"))
        .where("total > 1")
        .select("anchor", ceil(col("excerpts") / excerpts_per_shard).alias("shards"))
    )
    shard = xxhash64("anchor", pmod(xxhash64(*_TEXT_KEY, "start"), col("shards")))
    excerpt = struct(
        "start", "stop", shard.alias("shard"), (col("shards") > 1).alias("split")
    )
    by_text = join_skewed_lookup(anchors, shared_anchors, "anchor").groupBy(*_TEXT_KEY)
    return by_text.agg(collect_set(excerpt).alias("excerpts"))


def _compute_anchor_runs(
    batches: Iterable[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of suffixes (``start`` to ``stop``) that share an ``anchor``."""
    for batch in rebatch_by_text_size(batches, _REMOVAL_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        is_window_start = window_start_mask(offsets, length)
        for block_start in range(0, len(data) - length + 1, _SCAN_BATCH_BYTES):
            block = data[block_start : block_start + _SCAN_BATCH_BYTES + length - 1]
            ngram_hashes = _hash_substrings(block, length - reach)
            anchors = rolling_min(ngram_hashes, reach + 1)
            is_run_start = change_mask(anchors)
            boundaries = np.append(
                np.flatnonzero(is_run_start),
                (offsets - block_start).clip(0, len(anchors)),
            )
            starts, stops = _split_long_runs(
                *find_runs(
                    is_window_start[block_start : block_start + len(anchors)],
                    boundaries,
                )
            )
            # In periodic text, an anchor can recur within its own run of suffixes.
            repeats = np.flatnonzero((ngram_hashes[reach:] == anchors) & ~is_run_start)
            occurrences = (
                1 + np.searchsorted(repeats, stops) - np.searchsorted(repeats, starts)
            )
            rows = positions_to_rows(starts + block_start, offsets)
            shift = block_start - offsets[rows]
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in _TEXT_KEY}
                | {"start": starts + shift, "stop": stops + shift}
                | {"anchor": anchors[starts], "occurrences": occurrences}
            )


def _split_long_runs(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the long runs produced by periodic text into excerpts of bounded size."""
    n_chunks = (stops - starts - 1) // _SUFFIXES_PER_EXCERPT + 1
    starts = np.repeat(starts, n_chunks) + _SUFFIXES_PER_EXCERPT * concat_ranges(
        0 * starts, n_chunks
    )
    return starts, np.minimum(
        starts + _SUFFIXES_PER_EXCERPT, np.repeat(stops, n_chunks)
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    byte_hashes = mix64(np.arange(256, dtype=np.uint64))
    return rolling_hashes(byte_hashes.take(data), length).view(np.int64)


def _find_repeated_suffixes(excerpts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the runs of suffixes in non-singleton buckets, as rows with a null ``text``.

    Identical excerpts are sorted once and weighted by their count. A split shard may have more
    matches in other shards, so one copy of each of its excerpts is also returned with its ``text``.
    """
    encoded = excerpts["text"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    is_window_start = window_start_mask(offsets, length)
    _, pointers = sort_suffixes(data, length)
    counts = np.repeat(np.bincount(codes), np.diff(offsets)) * is_window_start
    is_repeated = np.bincount(pointers, counts)[pointers] > 1
    starts, stops = find_runs(is_window_start & is_repeated, offsets)

    run_offsets = np.searchsorted(starts, offsets)
    n_runs = np.diff(run_offsets)[codes]
    rows = np.repeat(np.arange(len(codes)), n_runs)
    run_indices = concat_ranges(run_offsets[codes], n_runs)
    shift = excerpts["start"].to_numpy()[rows] - offsets[codes[rows]]
    duplicate_runs = pa.record_batch(
        {name: excerpts[name].take(rows) for name in DOC_KEY}
        | {"start": starts[run_indices] + shift, "stop": stops[run_indices] + shift}
        | {"text": pa.nulls(len(rows), excerpts["text"].type)}
    )

    is_first_copy = change_mask(np.maximum.accumulate(codes))
    undecided = excerpts.filter(
        excerpts["split"].to_numpy(zero_copy_only=False) & is_first_copy
    )
    next_pass_excerpts = pa.record_batch(
        {name: undecided[name] for name in (*DOC_KEY, "start")}
        | {"stop": pa.nulls(len(undecided), pa.int64()), "text": undecided["text"]}
    )
    return pa.concat_batches([duplicate_runs, next_pass_excerpts])


def _find_cross_shard_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Find repeats by SHA-256 digest in excerpts still split across shards after the last pass."""
    positions = explode(sequence(lit(0), F.length("text") - length))
    suffixes = texts.withColumn("place", positions).select(
        *DOC_KEY,
        (col("origin") + col("place")).alias("start"),
        unhex(sha2(substring("text", col("place") + 1, length), 256)).alias("digest"),
    )
    duplicate_digests = suffixes.groupBy("digest").count().where("count > 1")
    matched = join_skewed_lookup(suffixes, duplicate_digests, "digest", "left_semi")
    return matched.select(*DOC_KEY, "start", (col("start") + 1).alias("stop"))


def _remove_byte_spans(spans: Column) -> Column:
    @arrow_udf(
        f"kept_bytes binary, n_bytes long, n_removed long, removed_spans {SPANS_TYPE}"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        slices = slice_texts(texts, _REMOVAL_BATCH_BYTES)
        return pa.concat_arrays(
            [_remove_byte_spans_batch(texts[rows], spans[rows]) for rows in slices]
        )

    return remove_spans_udf(text_or_empty(), spans)


def _remove_byte_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    starts, stops = find_runs(
        span_mask(len(data), *flatten_spans(spans, offsets[:-1])), offsets
    )
    columns = {
        "kept_bytes": remove_spans(data, offsets, starts, stops),
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(
            sizes_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
        ),
        "removed_spans": to_span_lists(starts, stops, offsets),
    }
    return pa.record_batch(columns).to_struct_array()
