"""Key-based deduplication and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when

from tillworks.operators.frames import fits_broadcast


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation prevents skew from hot keys."""
    return _one_per_key(df, key_cols, order_by, max_by)


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key. Partial aggregation prevents skew from hot keys."""
    return _one_per_key(df, key_cols, order_by, min_by)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key_cols]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("chosen")
    return df.groupBy(*key_cols).agg(selected_row).select(*key_cols, "chosen.*")


def replace_keys(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates`` plus the ``target`` rows whose key is not in ``updates``."""
    return (
        target.join(updates, list(key_cols), "left_anti")
        .unionByName(updates)
        .select(target.columns)
    )


def upsert(
    target: DataFrame, updates: DataFrame, key_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Insert ``updates`` with new keys, and apply the rest if they are newer by ``order_by``.

    Keys must be unique on both sides; a ``target`` row with a null ordering value is older than
    any update. The result has the columns of ``target`` plus ``action``: INSERTED, UPDATED or
    UNCHANGED. Pass materialized updates: when Spark knows they are small, it broadcasts them and
    scans the target without a shuffle, which a full outer join would not allow. Larger updates use
    a full outer join, which reads and shuffles each side once.
    """
    non_key_cols = [column for column in target.columns if column != key_col]
    value_cols = [column for column in non_key_cols if column not in order_by]

    def incoming_struct(columns: Sequence[str]) -> Column:
        return struct(*(f"_new.{column}" for column in columns))

    existing = target.withColumn("_stored", lit(True))
    incoming = updates.select(key_col, struct(*non_key_cols).alias("_new"))
    if fits_broadcast(updates):
        matched_keys = target.select(key_col).join(updates, key_col, "left_semi")
        inserts = incoming.join(matched_keys, key_col, "left_anti")
        joined = existing.join(incoming, key_col, "left").unionByName(
            inserts, allowMissingColumns=True
        )
    else:
        joined = existing.join(incoming, key_col, "full")

    is_insert = col("_stored").isNull()
    is_newer = col("_new").isNotNull() & (incoming_struct(order_by) > struct(*order_by))
    has_changes = incoming_struct(value_cols) != struct(*value_cols)
    action = (
        when(is_insert, "INSERTED")
        .when(is_newer & has_changes, "UPDATED")
        .otherwise("UNCHANGED")
    )
    merged_cols = [
        when(is_insert | is_newer, col(f"_new.{column}"))
        .otherwise(col(column))
        .alias(column)
        for column in non_key_cols
    ]
    return joined.select(key_col, *merged_cols, action.alias("action"))
