"""Passage-level deduplication using word windows that double in length at each level.

A long window can only repeat if the short windows inside it do. Short windows are therefore counted
first, the text is pruned to the passages around those that repeat, and the length is doubled on the
remainder, until it reaches the full window size or no candidate passages remain.

Below the full length, a window is represented by its anchor: the short window inside it with the
minimum hash. Equal windows have equal anchors, so no duplicate is missed. Adjacent windows usually
share an anchor, so the first level shuffles only about one record per eight words.

Each run of windows sharing an anchor is also compared as a whole. If the entire run occurs earlier,
it is a duplicate at every length and is resolved immediately. Only anchors with differing context
move on to the next level. For a copied passage that means just its boundaries, regardless of its
length or number of copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, struct

from tillworks.llm.arrays import (
    WordSpans,
    to_binary_array,
    change_mask,
    span_mask,
    doubling_steps,
    flatten_bytes,
    flatten_spans,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    positions_to_rows,
    find_runs,
    to_span_lists,
    rebatch_by_text_size,
    slice_texts,
    rolling_hashes,
    rolling_min,
    window_start_mask,
    remove_spans,
)
from tillworks.llm.documents import (
    DOC_KEY,
    SPANS_TYPE,
    select_keyed_texts,
    with_document_lookup,
)
from tillworks.llm.repeats import (
    PASSAGE_KEY,
    PASSAGE_KEY_SCHEMA,
    WINDOW_DTYPE,
    repeated_runs,
)
from tillworks.llm.spooling import reading_first, spool_batches
from tillworks.operators.frames import spread, union_all
from tillworks.storage.scratch import materialize, materialized

_BATCH_BYTES = 1 << 19


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, first_length: int = 5
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower position in
    the same document, always based on the original input. Whitespace between retained words is
    preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word offsets).
    Windows are compared by 128-bit hashes.

    Null or empty texts have no words and are returned unchanged; long texts are not truncated. Null
    ids sort last, and different texts with the same id are ordered by hash. Rows with the same id
    and text count as one document and get the same result. Empty input returns an empty result.
    """
    if window < 1 or first_length < 1:
        raise ValueError("window and first_length must be positive")
    spans = _find_repeated_spans(docs, window, min(first_length, window))
    return with_document_lookup(
        docs, spans, lambda lookup: _remove_word_spans(lookup["spans"])
    )


@materialized
def _find_repeated_spans(docs: DataFrame, window: int, first_length: int) -> DataFrame:
    """Return the word ``spans`` to remove for each document that has any."""
    passages = spread(select_keyed_texts(docs), *DOC_KEY).withColumn(
        "origin", lit(0).cast("long")
    )
    duplicate_runs = []
    for length in accumulate(
        doubling_steps(first_length, window), initial=first_length
    ):
        runs = materialize(_find_repeated_windows(passages, length, window))
        duplicate_runs.append(runs.where("NOT is_open"))
        undecided = runs.where("is_open")
        if length == window or undecided.isEmpty():
            break
        passages = materialize(_extract_undecided_passages(passages, undecided, window))
    start, stop = (col("origin") + col(name) for name in ("start", "stop"))
    span = struct(start.alias("start"), (stop + window - 1).alias("stop"))
    return (
        union_all(duplicate_runs)
        .groupBy(*DOC_KEY)
        .agg(collect_list(span).alias("spans"))
    )


def _find_repeated_windows(passages: DataFrame, length: int, window: int) -> DataFrame:
    """Return runs of window positions (``start`` to ``stop``) that are duplicates or undecided.

    Windows that share an anchor of ``length`` words are compared together, using the sums of their
    two hashes. At the full length every window is its own anchor, so none remains undecided.
    """

    def hash_window_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            words = WordSpans.split(*flatten_bytes(batch["text"]))
            hashes = words.hashes()
            ngram_hashes = rolling_hashes(hashes, length)
            anchors = rolling_min(ngram_hashes, window - length + 1)
            # Start a new run when an anchor recurs within a window, so no run has duplicates.
            is_run_start = change_mask(anchors) | (
                ngram_hashes[window - length :] == anchors
            )
            starts, stops = find_runs(
                window_start_mask(words.offsets, window), np.flatnonzero(is_run_start)
            )
            rows = positions_to_rows(starts, words.offsets)
            runs = np.zeros(len(starts), WINDOW_DTYPE)
            for name in PASSAGE_KEY:
                runs[name] = batch[name].to_numpy()[rows]
            runs["start"] = starts - words.offsets[rows]
            runs["stop"] = stops - words.offsets[rows]
            if length < window:
                runs["anchor"] = anchors[starts].view(np.int64)
            for name, word_hashes in (("hash", hashes), ("check", mix64(hashes))):
                prefix_sums = sizes_to_offsets(
                    rolling_hashes(word_hashes, window).view(np.int64)
                )
                runs[name] = prefix_sums[stops] - prefix_sums[starts]
            yield runs

    return repeated_runs(
        passages, hash_window_runs, spare_first=True, anchored=length < window
    )


def _extract_undecided_passages(
    passages: DataFrame, undecided: DataFrame, window: int
) -> DataFrame:
    """Extract a new passage for each run of ``undecided`` windows."""

    @reading_first
    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            words = WordSpans.split(*flatten_bytes(batch["text"]))
            starts, stops = flatten_spans(batch["spans"], words.offsets[:-1])
            stops += window - 1
            rows = positions_to_rows(starts, words.offsets)
            shift = batch["origin"].to_numpy()[rows] - words.offsets[rows]
            sizes = words.stops[stops - 1] - words.starts[starts]
            texts = to_binary_array(
                words.data[concat_ranges(words.starts[starts], sizes)],
                sizes_to_offsets(sizes),
            )
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in DOC_KEY}
                | {
                    "origin": starts + shift,
                    "stop": stops + shift,
                    "text": texts.cast(pa.binary()),
                }
            )

    spans = collect_list(struct("start", "stop")).alias("spans")
    joined = passages.join(
        undecided.groupBy(*PASSAGE_KEY).agg(spans).hint("merge"), PASSAGE_KEY
    )
    return joined.mapInArrow(
        extract_passages, f"{PASSAGE_KEY_SCHEMA}, stop long, text binary"
    )


def _remove_word_spans(spans: Column) -> Column:
    @arrow_udf(f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cleaned_batches = (
            _remove_word_spans_batch(texts[rows], spans[rows])
            for texts, spans in batches
            for rows in slice_texts(texts, _BATCH_BYTES)
        )
        return (batch.to_struct_array() for batch in spool_batches(cleaned_batches))

    return remove_spans_udf(col("text").cast("string"), spans)


def _remove_word_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.RecordBatch:
    """Remove each span of words along with its trailing whitespace."""
    data, offsets = flatten_bytes(texts.fill_null(""))
    words = WordSpans.split(data, offsets)
    is_removed = span_mask(len(words.starts), *flatten_spans(spans, words.offsets[:-1]))
    starts, stops = find_runs(is_removed, words.offsets)
    text_ends = offsets[positions_to_rows(starts, words.offsets) + 1]
    byte_stops = np.minimum(np.append(words.starts, len(data))[stops], text_ends)
    cleaned_texts = remove_spans(data, offsets, words.starts[starts], byte_stops).view(
        pa.string()
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(sizes_to_offsets(is_removed)[words.offsets]),
        "removed_spans": to_span_lists(starts, stops, words.offsets),
    }
    return pa.record_batch(columns)
