"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, with an escape cost for each longer context. A text is assigned the language that encodes
it in the fewest bits. Escapes follow method C with exclusion (Moffat, "Implementing the PPM Data
Compression Scheme", 1990), and the counts are frozen, so every text is scored independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    struct,
)

from tillworks.llm.arrays import (
    change_mask,
    flatten_bytes,
    uint64_windows,
    positions_to_rows,
)
from tillworks.llm.documents import text_or_empty, with_struct_fields
from tillworks.operators.frames import join_skewed_lookup
from tillworks.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_BLOCK_BYTES = 1 << 21
_MAX_PENDING_COUNTS = 1 << 20
# UTF-8 never uses this byte, so it can pad the context of a text's first bytes.
_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class _ContextLevel:
    """Counts for contexts of one length. A gram is a context plus one byte, packed into an int."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    escapes: np.ndarray
    # Total count of each context's bytes in the next shorter context, excluded after an escape.
    ruled_out: np.ndarray


class ContextTree:
    """Frozen counts for one language, built from grams of each size up to ``order`` + 1 bytes."""

    def __init__(
        self, order: int, sizes: np.ndarray, grams: np.ndarray, counts: np.ndarray
    ):
        self.levels: list[_ContextLevel] = []
        for size in range(1, min(order + 1, sizes.max()) + 1):
            indices = np.flatnonzero(sizes == size)
            indices = indices[np.argsort(grams[indices])]
            self._add_level(grams[indices], counts[indices])

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams), np.int64)
        pending_idx = np.arange(len(grams))
        for size, level in reversed(list(enumerate(self.levels, 1))):
            suffixes = _gram_suffix(grams[pending_idx], size)
            context_idx, context_found = _search_sorted(level.contexts, suffixes >> 8)
            gram_idx, gram_found = _search_sorted(level.grams, suffixes)
            weight = np.where(
                gram_found, level.counts[gram_idx], level.escapes[context_idx]
            )[context_found]
            context_idx = context_idx[context_found]
            active_idx = pending_idx[context_found]
            total = (
                level.totals[context_idx]
                - excluded_counts[active_idx]
                + level.escapes[context_idx]
            )
            bits[active_idx] += np.log2(total / weight)
            excluded_counts[active_idx] = level.ruled_out[context_idx]
            pending_idx = pending_idx[~gram_found]
        bits[pending_idx] += np.log2(256 - excluded_counts[pending_idx])
        return bits

    def _add_level(self, grams: np.ndarray, counts: np.ndarray) -> None:
        lower_order_counts = np.ones_like(counts)
        if self.levels:
            lower_level = self.levels[-1]
            lower_order_counts = lower_level.counts[
                _search_sorted(
                    lower_level.grams, _gram_suffix(grams, len(self.levels))
                )[0]
            ]
        contexts, starts, escapes = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, starts)
        excluded_counts = np.add.reduceat(lower_order_counts, starts)
        self.levels.append(
            _ContextLevel(grams, counts, contexts, totals, escapes, excluded_counts)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, rows, row_starts in _iter_gram_blocks(texts, self.order):
            encoded = grams.dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            is_text = _gram_suffix(distinct_grams, 1) != _PADDING_BYTE
            for language_idx, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(distinct_grams) * is_text
                bits[rows, language_idx] += np.add.reduceat(costs[indices], row_starts)
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in each ``text``, per ``lang``.

    Rows with a null or ``und`` label, or without text, are ignored; duplicate rows are each
    counted. ``max_grams`` limits the model size and is split equally between languages. A language
    over its limit has its rarest grams pruned, so its tree is deep only where the data is dense.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    labelled = docs.select(col("lang").cast("string"), _valid_text().alias("text"))
    max_order_counts = labelled.where(col("lang") != UNDETERMINED).mapInArrow(
        lambda batches: _count_grams(batches, order),
        "lang string, gram long, count long",
    )
    suffixes = [
        struct(
            lit(size).alias("size"), col("gram").bitwiseAND(256**size - 1).alias("gram")
        )
        for size in range(1, order + 2)
    ]
    with scratch_scope(docs.sparkSession):
        counts = materialize(
            _sum_counts(max_order_counts, "lang", "gram")
            .select("lang", inline(array(*suffixes)), "count")
            .transform(_sum_counts, "lang", "size", "gram")
        )
        table = _keep_most_frequent_grams(counts, max_grams).toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == language).select(
            ["size", "gram", "count"]
        )
        trees[language] = ContextTree(
            order, *(values.to_numpy() for values in lang_counts.columns)
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and its ``bits_per_byte``, using only ``text``.

    Text that is null or has no letters is labelled ``und`` with score 0 and null bits, as is all
    text if the model has no languages. Ties are broken alphabetically by language. Each row is
    scored independently and without truncation; other columns pass through.
    """
    labels = np.array([*model.trees, UNDETERMINED], object)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        bits = np.column_stack((model.code_lengths(texts), np.full(len(texts), 1e300)))
        is_identifiable = _has_letter(texts) & bool(model.trees)
        min_bits = bits.min(axis=1)
        columns = {
            "lang_pred": pa.array(
                labels[np.where(is_identifiable, bits.argmin(axis=1), -1)], pa.string()
            ),
            "score": is_identifiable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": pc.divide(
                pa.array(min_bits, mask=~is_identifiable), pc.binary_length(texts)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(docs, identify(_valid_text()))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _sum_counts(counts: DataFrame, *key: str) -> DataFrame:
    return counts.groupBy(*key).agg(F.sum("count").alias("count"))


def _keep_most_frequent_grams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent grams, within its share of ``max_grams``.

    Suffixes of retained grams are also retained. The count cutoff comes from a log-scale histogram,
    which has at most a few hundred rows per language.
    """
    grams_per_lang = max_grams // max(counts.select("lang").distinct().count(), 1)
    cumulative_grams = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("count"))
    )
    cutoffs = (
        counts.groupBy("lang", floor(4 * log2("count")))
        .agg(count("*").alias("grams"), F.min("count").alias("count"))
        .withColumn("so_far", cumulative_grams)
        .where(col("so_far") <= grams_per_lang)
        .groupBy("lang")
        .agg(F.min("count").alias("floor"))
    )
    return (
        join_skewed_lookup(counts, cutoffs, "lang")
        .where(col("count") >= col("floor"))
        .drop("floor")
    )


def _count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order grams per language, pre-aggregating across blocks before yielding."""
    pending: list[pa.Table] = []
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for grams, _, _ in _iter_gram_blocks(texts, order):
                grams, counts = grams.value_counts().flatten()
                columns = {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
                pending.append(
                    pa.table(columns).filter(
                        _gram_suffix(grams.to_numpy(), 1) != _PADDING_BYTE
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    yield from _merge_count_batches(pending)
                    pending = []
    if pending:
        yield from _merge_count_batches(pending)


def _merge_count_batches(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(["lang", "gram"], use_threads=False)
    totals = grouped.aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "count"}).to_batches()


def _iter_gram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each block's grams (one ending at each byte), row indices and row start offsets."""
    padding = bytes([_PADDING_BYTE] * (order + 1))
    data, offsets = flatten_bytes(
        pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, padding)
    )
    for start in range(0, len(data) - order, _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(data) - order)
        grams = uint64_windows(data[start : stop + order])[: stop - start] >> np.uint64(
            8 * (7 - order)
        )
        row_starts = offsets[:-1][offsets[:-1] < stop].clip(start)
        row_starts = row_starts[change_mask(row_starts)]
        yield pa.array(grams.view(np.int64)), positions_to_rows(
            row_starts, offsets
        ), row_starts - start


def _gram_suffix(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & (256**size - 1)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index into ``sorted_array`` for each value, and an exact-match mask."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values
