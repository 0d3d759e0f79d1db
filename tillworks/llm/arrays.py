"""Vectorized helpers that process the texts in an Arrow batch as one flat NumPy byte array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose sizes exceed ``limit`` by at most their last row."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    chunk_starts = np.flatnonzero(change_mask(chunk_ids)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def slice_texts(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``max_bytes`` to bound per-task memory usage."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` in its ``text`` column."""
    for batch in batches:
        for rows in slice_texts(batch["text"], max_bytes):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, content_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key_col`` to about ``max_bytes`` without splitting any group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bounds = np.append(
            np.flatnonzero(change_mask(batch[key_col].to_numpy())), len(batch)
        )
        sizes = np.diff(flatten_bytes(batch[content_col])[1][bounds])
        chunks = [
            batch[bounds[span.start] : bounds[span.stop]]
            for span in slice_by_size(sizes, max_bytes)
        ]
        yield from chunks[:-1]
        pending = chunks[-1:]
    yield from pending


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their row offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_spans(
    spans: pa.Array, row_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-row span lists into ``start`` and ``stop`` arrays, offset by ``row_starts``."""
    shift = np.repeat(row_starts, spans.value_lengths().fill_null(0).to_numpy())
    flat = spans.flatten()
    return flat.field("start").to_numpy() + shift, flat.field("stop").to_numpy() + shift


def to_span_lists(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Invert ``flatten_spans``. Spans must be sorted and must not cross row boundaries."""
    row_starts = offsets[positions_to_rows(starts, offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, stops - row_starts], ["start", "stop"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove byte spans from each row. Spans must be sorted, disjoint and each within one row."""
    removed_before = sizes_to_offsets(stops - starts)[np.searchsorted(starts, offsets)]
    remaining_bytes = data[~span_mask(len(data), starts, stops)]
    return to_binary_array(remaining_bytes, offsets - removed_before).cast(pa.binary())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_to_rows(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map positions in a flat array to row indices."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def span_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any span. Spans may overlap."""
    starts = np.sort(starts).clip(0, size)
    stops = np.sort(stops).clip(0, size)
    stops = np.minimum(stops, np.append(starts[1:], size)[: len(stops)])
    bounds = np.concatenate(([0], np.column_stack((starts, stops)).ravel(), [size]))
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def find_runs(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of runs of true values, splitting runs at ``split_points``."""
    is_boundary = np.append(change_mask(mask), True)
    is_boundary[split_points] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``length`` items fits in one row."""
    return span_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=1)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``length`` hashes."""
    for step in doubling_steps(1, length):
        combined = hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))
        combined *= _MIX_MULTIPLIERS[0]
        combined += hashes[step:]
        hashes = combined
    return mix64(hashes)


def rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    for step in doubling_steps(1, length):
        values = np.minimum(values[:-step], values[step:])
    return values


def doubling_steps(size: int, target: int) -> Iterator[int]:
    """Yield increments that repeatedly double ``size``, capping the last to reach ``target``."""
    while size < target:
        yield min(size, target - size)
        size *= 2


@dataclass(frozen=True)
class WordSpans:
    """Words in a batch of texts, as byte ranges of ``data``; ``offsets`` groups them by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def split(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
        """Split texts into words on ASCII whitespace."""
        starts, stops = find_runs(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
        )
        return WordSpans(data, starts, stops, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte blocks."""
        block_counts = (self.stops - self.starts + 7) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        shifts = np.repeat(self.starts - 8 * block_offsets[:-1], block_counts)
        positions = 8 * np.arange(block_offsets[-1]) + shifts
        remaining = np.repeat(self.stops, block_counts) - positions
        blocks = uint64_windows(self.data)[positions] >> (
            8 * np.maximum(8 - remaining, 0)
        ).view(np.uint64)
        return np.add.reduceat(
            mix64(blocks + remaining.view(np.uint64) * _GOLDEN_GAMMA),
            block_offsets[:-1],
        )
