"""Database integrity constraints, implemented as set-based DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tillworks.functions.text import fold_case_and_accents
from tillworks.operators.frames import join_skewed_lookup, union_all
from tillworks.operators.ordered import SumBefore, range_partition_rows
from tillworks.schema import TABLES, TEXT, Field


def null_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null in each row."""
    return concat_ws(",", *(when(col(name).isNull(), name) for name in columns))


def count_violations(
    df: DataFrame, conditions: Mapping[str, Column], id_col: str
) -> DataFrame:
    """Evaluate several named violation conditions in one pass.

    Returns one row per ``rule`` with the number of rows ``checked``, the number of ``violations``
    and ``first_id``, the lowest ``id_col`` value among the violating rows.
    """
    rule_stats = [
        struct(
            lit(rule).alias("rule"),
            count("*").alias("checked"),
            count_if(is_violation).alias("violations"),
            F.min(when(is_violation, col(id_col))).alias("first_id"),
        )
        for rule, is_violation in conditions.items()
    ]
    return df.agg(array(*rule_stats).alias("findings")).select(inline("findings"))


def count_nulls(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Return ``checked``, ``null_count`` and the lowest ``id_col`` with a null for each column."""
    counts = count_violations(
        df, {name: col(name).isNull() for name in columns}, id_col
    )
    return counts.toDF("column_name", "checked", "null_count", f"first_{id_col}")


def normalize_key(df: DataFrame, column: str) -> Column:
    """Normalize a key for comparison: fold case and accents in text, and leave other types as is."""
    return (
        fold_case_and_accents(column)
        if df.schema[column].dataType == TEXT
        else col(column)
    )


def find_duplicate_values(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the duplicated non-null values of a key ``column``, with their ``record_count``.

    Text comparison ignores case and accents; the variant that sorts first is reported.
    """
    return (
        df.where(col(column).isNotNull())
        .groupBy(*within, normalize_key(df, column).alias("_compared"))
        .agg(F.min(column).alias(column), count("*").alias("record_count"))
        .where(col("record_count") > 1)
        .drop("_compared")
    )


def reject_duplicates(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    reason: Column,
    within: Sequence[str] = (),
    stored: DataFrame | None = None,
) -> DataFrame:
    """Set ``reason`` on each row whose ``column`` value duplicates an earlier or ``stored`` row.

    Rows with a null value or an existing ``reason`` are ignored. Keys are aggregated separately,
    and only those that are duplicated or already stored are joined back.
    """
    key_cols = [*within, "_compared"]
    sort_key = when(col("reason").isNull(), struct(*order_by))
    keyed = df.withColumn("_compared", normalize_key(df, column))
    key_stats = (
        keyed.where(col(column).isNotNull())
        .groupBy(*key_cols)
        .agg(F.min(sort_key).alias("_first"), count(sort_key).alias("_holders"))
    )
    if stored is None:
        key_stats = key_stats.withColumn("_held", lit(False))
    else:
        key_stats = with_exists_flag(key_stats, "_compared", stored, column, "_held")
    conflicts = key_stats.where("_held OR _holders > 1")
    new_reason = coalesce(
        "reason", when(col("_held") | (sort_key > col("_first")), reason)
    )
    return (
        join_skewed_lookup(keyed, conflicts, key_cols, "left")
        .withColumn("reason", new_reason)
        .select(df.columns)
    )


def reject_key_conflicts(
    df: DataFrame, stored: DataFrame, column: str, order_by: Sequence[str], reason: str
) -> DataFrame:
    """Set ``reason`` on rows that would duplicate a ``column`` value if inserted into ``stored``."""
    return reject_duplicates(df, column, order_by, lit(reason), stored=stored)


def with_exists_flag(
    df: DataFrame, column: str, stored: DataFrame, key_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where ``column`` exists in the unique ``key_col`` of ``stored``."""
    stored_keys = stored.select(normalize_key(stored, key_col).alias("_stored"))
    joined = df.join(stored_keys, normalize_key(df, column) == col("_stored"), "left")
    return joined.withColumn(flag_col, col("_stored").isNotNull()).drop("_stored")


def find_orphans(
    children: DataFrame, foreign_key: Field, parents: DataFrame
) -> DataFrame:
    """Return the rows of ``children`` whose foreign key matches no row of ``parents``."""
    parent_keys = parents.select(
        normalize_key(parents, TABLES[foreign_key.parent].key.name).alias("_parent")
    )
    join_condition = normalize_key(children, foreign_key.name) == col("_parent")
    return children.join(parent_keys, join_condition, "left_anti")


def get_max_id(*tables: DataFrame) -> int:
    """Return the maximum ``id`` across the given tables, or 0 if none is positive."""
    max_id = (
        union_all(table.select("id") for table in tables).agg(F.max("id")).first()[0]
    )
    return max(max_id or 0, 0)


def assign_ids(df: DataFrame, order_by: Sequence[str], above: int) -> DataFrame:
    """Assign consecutive ids after ``above``, in sort order, to rows whose ``id`` is null or 0.

    The added ``assigned`` column flags the rows that received a new id.
    """
    # Unlike a coalesce, this predicate is pushed down to Parquet, which skips non-matching files.
    needs_id = col("id").isNull() | (col("id") == 0)
    numbered = range_partition_rows(df.where(needs_id), order_by).with_columns(
        _earlier=SumBefore(lit(1))
    )
    new_id = col("_earlier") + 1 + above
    assigned = numbered.rows.withColumns({"id": new_id, "assigned": lit(True)}).drop(
        "_earlier"
    )
    return assigned.unionByName(df.where(~needs_id).withColumn("assigned", lit(False)))
