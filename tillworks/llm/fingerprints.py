"""Document fingerprints for diffing two versions, based on invertible Bloom lookup tables (IBLTs).

Each distinct paragraph's digest is added to three cells of a small table. Subtracting one version's
table from another's cancels the paragraphs they share. A digest can be recovered from any pure cell
(one that holds a single digest); removing it from its other cells exposes more pure cells, until
the table is empty. If this peeling stalls, both versions are sketched again in a larger table. See
Goodrich and Mitzenmacher, "Invertible Bloom Lookup Tables" (2011).

All operations are row-level expressions of built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    lower,
    pmod,
    raise_error,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tillworks.llm.documents import column, let, with_struct_fields

NUM_HASHES = 3
FINGERPRINT_WIDTH = 8

_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 14
_MAX_PEELING_ROUNDS = 32


def fingerprint(text: Column) -> Column:
    """Return a text's sketch ``cells`` and the paragraph ``digests`` needed to rebuild it on retry.

    A paragraph is a non-blank line; duplicates count once. Null or empty text has no paragraphs and
    no cells. The entire text is sketched into at most 24 cells, regardless of its length.
    """
    lines = split(coalesce(text.cast("string"), lit("")), "\n")
    paragraphs = F.filter(lines, lambda line: line.rlike(r"\S"))
    return let(
        array_distinct(transform(paragraphs, paragraph_digest)),
        lambda digests: struct(
            _sum_by_cell(_build_entries(digests, 1, lit(FINGERPRINT_WIDTH))).alias(
                "cells"
            ),
            digests.alias("digests"),
        ),
    )


def paragraph_digest(paragraph: Column) -> Column:
    """Return the hash that identifies a paragraph in a diff."""
    return xxhash64(paragraph)


def format_fingerprint(sketch: Column) -> Column:
    """Format non-empty cells as ``cell:count:digests:checks`` in hex, or ``-`` if there are none."""

    def format_cell(cell: Column) -> Column:
        return concat_ws(
            ":", *(F.hex(cell[name]) for name in ("cell", "count", "digest", "check"))
        )

    formatted = lower(array_join(transform(sketch["cells"], format_cell), ","))
    return when(size(sketch["cells"]) > 0, formatted).otherwise("-")


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two fingerprints by subtracting their sketches and peeling the result.

    Returns a struct with the ``removed`` and ``added`` digests, the ``n_cells`` of the table that
    decoded successfully, and ``likeness``, the Jaccard similarity of the paragraphs, which is 1 for
    two empty texts.
    """

    def try_decode(state: Column, width: Column) -> Column:
        stored = concat(old["cells"], transform(new["cells"], _negate_cell))
        rebuilt = concat(
            _build_entries(old["digests"], 1, width),
            _build_entries(new["digests"], -1, width),
        )
        subtracted = _sum_by_cell(
            when(width == FINGERPRINT_WIDTH, stored).otherwise(rebuilt)
        )
        is_decoded = (state["width"] > 0) & (size(state["cells"]) == 0)
        return when(is_decoded, state).otherwise(_peel_sketch(subtracted, width))

    def build_result(state: Column) -> Column:
        def get_digests(count: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda entry: entry["count"] == count)[
                    "digest"
                ]
            )

        n_old = size(old["digests"])
        decode_failed = size(state["cells"]) > 0
        similarity = try_divide(
            n_old - size(get_digests(1)), n_old + size(get_digests(-1))
        )
        return when(decode_failed, raise_error("no sketch could be peeled")).otherwise(
            struct(
                get_digests(1).alias("removed"),
                get_digests(-1).alias("added"),
                (NUM_HASHES * state["width"]).alias("n_cells"),
                coalesce(similarity, lit(1.0)).alias("likeness"),
            )
        )

    widths = lit(
        [
            FINGERPRINT_WIDTH * _GROWTH_FACTOR**retries
            for retries in range(_MAX_ATTEMPTS)
        ]
    )
    return aggregate(
        widths, _initial_peeling_state(array(), lit(0)), try_decode, build_result
    )


def compare_versions(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add the ``diff_fingerprints`` fields for two text columns, treating null as empty.

    Rows are compared independently, so duplicate rows get identical results and empty input
    produces empty output.
    """
    fingerprints = array(fingerprint(column(old_col)), fingerprint(column(new_col)))
    return with_struct_fields(
        df,
        let(fingerprints, lambda versions: diff_fingerprints(versions[0], versions[1])),
    )


def _cell_struct(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _negate_cell(cell: Column) -> Column:
    return _cell_struct(cell["cell"], -cell["count"], cell["digest"], cell["check"])


def _hash_to_cells(digest: Column, count: Column, width: Column) -> Column:
    """Return a digest's entries, one in each third of the table so that they never collide."""
    indices = (
        subtable * width + pmod(xxhash64(digest, lit(subtable)), width).cast("int")
        for subtable in range(NUM_HASHES)
    )
    return array(
        *(_cell_struct(index, count, digest, xxhash64(digest)) for index in indices)
    )


def _build_entries(digests: Column, count: int, width: Column) -> Column:
    return flatten(
        transform(digests, lambda digest: _hash_to_cells(digest, lit(count), width))
    )


def _sum_by_cell(entries: Column) -> Column:
    """Merge entries by cell and drop empty cells. Sorting keeps this near linear at any width."""

    def merge_entry(acc: Column, entry: Column) -> Column:
        digest, checksum = (
            acc[name].bitwiseXOR(entry[name]) for name in ("digest", "check")
        )
        return _cell_struct(
            entry["cell"], acc["count"] + entry["count"], digest, checksum
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(sorted_entries, index)["cell"].eqNullSafe(
                get(sorted_entries, index - 1)["cell"]
            )

        def sum_range(start: Column, stop: Column) -> Column:
            return aggregate(
                F.slice(sorted_entries, start + 2, stop - start - 1),
                sorted_entries[start],
                merge_entry,
            )

        boundaries = F.filter(sequence(lit(0), size(sorted_entries)), is_boundary)
        return let(
            boundaries,
            lambda bounds: zip_with(
                bounds, F.slice(bounds, 2, size(bounds)), sum_range
            ),
        )

    cells = let(sort_array(entries), sum_runs)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["check"] != 0))


def _peeling_state(
    cells: Column, decoded: Column, width: Column, made_progress: Column
) -> Column:
    return struct(
        cells.alias("cells"),
        decoded.alias("found"),
        width.alias("width"),
        made_progress.alias("moving"),
    )


def _initial_peeling_state(cells: Column, width: Column) -> Column:
    cells = cells.cast(
        "array<struct<cell: int, count: int, digest: long, check: long>>"
    )
    decoded = array().cast("array<struct<count: int, digest: long>>")
    return _peeling_state(cells, decoded, width, lit(True))


def _peel_sketch(cells: Column, width: Column) -> Column:
    """Decode a sketch by iteratively removing the digests found in pure cells."""

    def find_pure_entries(table: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["check"] == xxhash64(cell["digest"])
            )

        return transform(
            array_distinct(F.filter(table, is_pure)["digest"]),
            lambda digest: struct(lit(count).alias("count"), digest.alias("digest")),
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_entries(entries: Column) -> Column:
            negated = transform(
                entries,
                lambda entry: _hash_to_cells(entry["digest"], -entry["count"], width),
            )
            remaining = _sum_by_cell(concat(state["cells"], flatten(negated)))
            made_progress = size(entries) > 0
            remaining = when(made_progress, remaining).otherwise(state["cells"])
            return _peeling_state(
                remaining, concat(state["found"], entries), width, made_progress
            )

        pure_entries = concat(
            find_pure_entries(state["cells"], 1), find_pure_entries(state["cells"], -1)
        )
        return when(state["moving"], let(pure_entries, remove_entries)).otherwise(state)

    return aggregate(
        lit([0] * _MAX_PEELING_ROUNDS), _initial_peeling_state(cells, width), peel
    )
