"""Word shingle sets and the overlap bounds implied by a Jaccard threshold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, lit, nullif

from tillworks.llm.arrays import (
    WordSpans,
    change_mask,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_text_size,
    rolling_hashes,
    window_start_mask,
)

_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, stored as a fraction so pairs exactly at the threshold match."""

    shared: int
    of: int

    @staticmethod
    def at(similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return JaccardThreshold(
            *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
        )

    def is_met(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return self.of * overlap >= self.shared * union

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens a set of this size shares with any linked set."""
        return _ceil_fraction(size, self.shared, self.of)

    def least_overlap_with_larger(self, size: Column) -> Column:
        """Return the minimum overlap with any linked set of equal or greater size."""
        return _ceil_fraction(size, 2 * self.shared, self.of + self.shared)

    def distance_steps(self, overlap: Column, union: Column, steps: int) -> Column:
        """Quantize the Jaccard distance, rounding up, so the distance threshold maps to ``steps``.

        Return null if the distance threshold is 0.
        """
        denominator = nullif(union * (self.of - self.shared), lit(0))
        return _ceil_fraction(union - overlap, steps * self.of, denominator)


def with_shingles(df: DataFrame, n_words: int) -> DataFrame:
    """Replace the non-null ``text`` column with its ``tokens``, their ``size`` and ``digest``.

    Tokens are the sorted, distinct 64-bit hashes of every ``n_words`` consecutive words, after
    ASCII lowercasing. A text with fewer words yields one token; a text with no words yields none.
    """
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            tokens, offsets = _build_token_sets(batch["text"], n_words)
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_cols}
                | {
                    "size": np.diff(offsets),
                    "digest": np.diff(sizes_to_offsets(tokens)[offsets]),
                }
                | {"tokens": to_list_array(tokens, offsets)}
            )

    return df.mapInArrow(
        shingle_batches,
        f"{passthrough_schema.toDDL()}, size long, digest long, tokens array<long>",
    )


def _build_token_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    words = WordSpans.split(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(n_words - word_counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    tokens = rolling_hashes(hashes, n_words).view(np.int64)
    tokens = tokens[
        window_start_mask(sizes_to_offsets(word_counts + padding), n_words)[
            : len(tokens)
        ]
    ]

    offsets = sizes_to_offsets(np.maximum(word_counts + padding - n_words + 1, 0))
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_first = np.append(change_mask(tokens), True)
    is_first[offsets] = True
    return tokens[is_first[:-1]], sizes_to_offsets(is_first)[offsets]


def _ceil_fraction(size: Column, numerator: int, denominator: int | Column) -> Column:
    return call_function("div", size * numerator + denominator - 1, lit(denominator))
