"""Find duplicate hashed windows in a corpus without creating a Spark row per window.

Windows are small and numerous, so they are shuffled in blocks: first by hash to co-locate equal
windows, and then, for duplicates only, by document to merge adjacent windows back into runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    mix64,
    rebatch_by_group,
)
from tillworks.llm.documents import DOC_KEY, DOC_KEY_SCHEMA
from tillworks.llm.spooling import reading_first

# A passage is a contiguous range of a document's words; ``origin`` is its starting word offset.
PASSAGE_KEY = [*DOC_KEY, "origin"]
PASSAGE_KEY_SCHEMA = f"{DOC_KEY_SCHEMA}, origin long"
# A run of a passage's windows with start positions from ``start`` to ``stop``. ``hash`` and
# ``check`` fingerprint the entire run, and runs that share any window have the same ``anchor``.
WINDOW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", "hash", "check", *reversed(DOC_KEY))]
    + [(name, np.int32) for name in ("state", "origin", "start", "stop")]
)

# Pending states: _ALONE (no conflict so far) and _CONTESTED (a different run shares its anchor).
# Final states: _OPEN (needs a finer-grained comparison) and _REPEATED (confirmed duplicate).
_ALONE, _CONTESTED, _OPEN, _REPEATED = range(4)
_RUN_DTYPE = np.dtype(
    [(name, WINDOW_DTYPE[name]) for name in (*PASSAGE_KEY, "state", "start", "stop")]
)
_BLOCK_SCHEMA = "bucket long, block binary"
_CHUNK_BYTES = 8 << 20
_MIN_BUCKETS = 2048
_BUCKETS_PER_PARTITION = 8


def repeated_runs(
    passages: DataFrame,
    extract_windows: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    spare_first: bool,
    anchored: bool = False,
) -> DataFrame:
    """Return the runs of windows, from ``start`` to ``stop``, whose hash and check are duplicated.

    ``extract_windows`` converts batches of passages to ``WINDOW_DTYPE`` arrays. If ``spare_first``
    is set, each earliest occurrence is excluded. A task holds about 8 MB or one bucket at a time.

    If ``anchored`` is set, different runs with the same anchor may be partial duplicates. Unless
    found to be full duplicates, they are flagged ``is_open`` for a finer-grained comparison.
    """
    n_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * n_partitions)
    key = "anchor" if anchored else "hash"

    @reading_first
    def bucket_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _rechunk_records(extract_windows(batches)):
            states, is_representative = _compared(windows, key, spare_first)
            # Only representatives are compared after the shuffle. Other runs are resolved map-side
            # and can go to any bucket, so a frequent window does not cause skew.
            pending = windows.compress(is_representative)
            pending["state"] = np.where(
                states[is_representative] == _OPEN, _CONTESTED, _ALONE
            )
            windows["state"] = np.where(
                is_representative & (states == _OPEN), _ALONE, states
            )
            resolved = _merged(_select_open_and_repeated_runs(windows), WINDOW_DTYPE)
            keys = np.concatenate((pending[key], _document_hash(resolved)))
            yield _pack_blocks(_concat_records([pending, resolved]), keys, n_buckets)

    def resolve_pending(windows: np.ndarray) -> np.ndarray:
        is_pending = windows["state"] < _OPEN
        windows = _concat_records([windows])
        windows["state"][is_pending] = _compared(
            windows.compress(is_pending), key, spare_first
        )[0]
        return _select_open_and_repeated_runs(windows)

    @reading_first
    def compare_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _rechunk_records(
            map(resolve_pending, _unpack_blocks(batches, WINDOW_DTYPE))
        ):
            yield _pack_blocks(runs, _document_hash(runs), n_buckets)

    @reading_first
    def merge_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _unpack_blocks(batches, _RUN_DTYPE):
            runs = _merged(chunk, _RUN_DTYPE)
            columns = {
                name: runs[name].astype(np.int64)
                for name in (*PASSAGE_KEY, "start", "stop")
            }
            yield pa.record_batch(columns | {"is_open": runs["state"] == _OPEN})

    by_key = _repartition_by_bucket(passages.mapInArrow(bucket_windows, _BLOCK_SCHEMA))
    by_document = _repartition_by_bucket(by_key.mapInArrow(compare_runs, _BLOCK_SCHEMA))
    output_schema = f"{PASSAGE_KEY_SCHEMA}, start long, stop long, is_open boolean"
    return by_document.mapInArrow(merge_runs, output_schema)


def _compared(
    windows: np.ndarray, key: str, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's state within ``windows`` and a mask of the representative runs.

    Each anchor (or hash and check, if unanchored) has one representative, an earliest occurrence.
    """
    states = np.where(windows["state"] == _CONTESTED, _OPEN, _ALONE)
    is_representative = np.ones(len(windows), bool)
    dup_indices, group_ids = _find_duplicate_keys(windows[key])
    if not len(dup_indices):
        return states, is_representative
    windows = windows.take(dup_indices)
    labels, is_first = _label_occurrences(windows)
    if key == "anchor":
        is_conflict = change_mask(labels) & ~change_mask(group_ids)
        group_has_conflict = (
            np.bincount(group_ids, is_conflict | (windows["state"] == _CONTESTED)) > 0
        )
        states[dup_indices[group_has_conflict[group_ids]]] = _OPEN
    else:
        group_ids = labels
    is_repeated = (
        ~is_first if spare_first else np.bincount(labels, ~is_first)[labels] > 0
    )
    states[dup_indices[is_repeated]] = _REPEATED
    is_representative[dup_indices] = False
    is_representative[
        dup_indices[is_first][np.unique(group_ids[is_first], return_index=True)[1]]
    ] = True
    return states, is_representative


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated keys, sorted by key, and the group id of each."""
    order = np.argsort(keys)
    is_group_start = change_mask(keys[order])
    is_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
    return order[is_duplicate], np.cumsum(is_group_start[is_duplicate]) - 1


def _label_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each run by its hash and check, and flag the earliest occurrence of each label.

    Duplicate input rows produce runs at identical positions, which count as one occurrence.
    """
    order = np.argsort(windows["hash"])
    sorted_windows = windows.take(order)
    if not np.array_equal(
        _field_change_mask(sorted_windows, ["hash", "check"]),
        change_mask(sorted_windows["hash"]),
    ):
        order = np.lexsort((windows["check"], windows["hash"]))
        sorted_windows = windows.take(order)
    is_group_start = _field_change_mask(sorted_windows, ["hash", "check"])
    group_starts = np.flatnonzero(is_group_start)
    labels = np.cumsum(is_group_start) - 1
    is_first = np.ones(len(sorted_windows), bool)
    for name in (*PASSAGE_KEY, "start"):
        values = np.where(
            is_first, sorted_windows[name], np.iinfo(WINDOW_DTYPE[name]).max
        )
        is_first &= values == np.minimum.reduceat(values, group_starts)[labels]
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return labels[inverse_order], is_first[inverse_order]


def _select_open_and_repeated_runs(windows: np.ndarray) -> np.ndarray:
    """Return the ``_OPEN`` and ``_REPEATED`` runs without their hash fields."""
    return windows.compress(windows["state"] >= _OPEN)[list(_RUN_DTYPE.names)].astype(
        _RUN_DTYPE
    )


def _merged(runs: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Merge adjacent or overlapping runs that have the same passage and state."""
    runs = runs.take(
        np.lexsort([runs[name] for name in ("start", "state", *PASSAGE_KEY)])
    )
    # Offset each (passage, state) group past the previous one so one running maximum covers all.
    group_offsets = np.cumsum(_field_change_mask(runs, [*PASSAGE_KEY, "state"])) << 32
    max_stops = np.maximum.accumulate(group_offsets + runs["stop"])
    first_indices = np.flatnonzero(
        group_offsets + runs["start"] > np.append(0, max_stops)[:-1]
    )
    merged = np.zeros(len(first_indices), dtype)
    merged[list(_RUN_DTYPE.names)] = runs.take(first_indices)
    merged["stop"] = np.maximum.reduceat(runs["stop"], first_indices)
    return merged


def _field_change_mask(records: np.ndarray, names: Iterable[str]) -> np.ndarray:
    return np.logical_or.reduce([change_mask(records[name]) for name in names])


def _document_hash(records: np.ndarray) -> np.ndarray:
    return records["doc"] ^ records["variant"]


def _concat_records(parts: list[np.ndarray]) -> np.ndarray:
    """Concatenate records into a new array, copying raw bytes to avoid a field-by-field copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _rechunk_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Regroup records into non-empty arrays of about ``_CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += part.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield _concat_records(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield _concat_records(buffer)


def _pack_blocks(
    records: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records by key into one binary ``block`` per non-empty ``bucket``."""
    buckets = (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).view(np.int64)
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    bucket_starts = np.flatnonzero(change_mask(buckets[order]))
    offsets = np.append(bucket_starts, len(records)) * records.itemsize
    blocks = to_binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]], "block": blocks.cast(pa.binary())}
    )


def _repartition_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("bucket")


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_group(batches, "bucket", "block", _CHUNK_BYTES // 8):
        yield flatten_bytes(batch["block"])[0].view(dtype)
