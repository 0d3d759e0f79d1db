"""Buffer a Python task's output until Spark has finished sending its input.

Input and output share one socket. If a task writes a large batch while its input is backed up, the
buffers fill in both directions, and a packet dropped at that point can hang the connection
permanently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from tempfile import SpooledTemporaryFile

import pyarrow as pa

_MAX_MEMORY_BYTES = 16 << 20


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, spilling to a temporary file above 16 MB."""
    with SpooledTemporaryFile(_MAX_MEMORY_BYTES) as spool:
        batch_metadata = [
            (spool.write(batch.serialize()), batch.schema) for batch in batches
        ]
        spool.seek(0)
        for size, schema in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(spool.read(size)), schema)


def reading_first(step: Callable[..., Iterable[pa.RecordBatch]]) -> Callable:
    """Decorate a ``mapInArrow`` function so that it emits output only after consuming its input."""

    @wraps(step)
    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return spool_batches(step(batches))

    return wrapper
