"""Skew-resistant ranks, running sums and lag/lead values.

A window function sends all rows of a group to a single task. Here the rows are first
range-partitioned into evenly sized slices, so a large group spans many slices. The window runs
within each slice, and its result is combined with partial aggregates of the other slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillworks.storage.scratch import materialize

_SLICE = "_slice"


class RunningColumn(Protocol):
    """A value computed over the preceding rows, or the following rows if ``looks_ahead`` is set."""

    value: Column
    looks_ahead: bool

    def fold(self, values: Column) -> Column:
        """Return the window aggregate, applied both to rows and to per-slice partial aggregates."""

    def summarize(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a group's rows within one slice."""

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        """Merge the result from a row's own slice with the result from the other slices."""


@dataclass(frozen=True)
class SumBefore:
    """The sum of ``value`` over the group's preceding rows, or 0 for its first row."""

    value: Column
    looks_ahead = False

    def fold(self, values: Column) -> Column:
        return F.sum(values)

    def summarize(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return coalesce(within_slice, lit(0)) + coalesce(cross_slice, lit(0))


@dataclass(frozen=True)
class LastBefore:
    """The last non-null ``value`` among the group's preceding rows."""

    value: Column
    looks_ahead = False

    def fold(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def summarize(self, sort_key: Column) -> Column:
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        return coalesce(within_slice, cross_slice)


class FirstAfter(LastBefore):
    """The first non-null ``value`` among the group's following rows."""

    looks_ahead = True


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into slices by sort order; created by ``range_partition_rows``."""

    sliced: DataFrame
    group_by: tuple[str, ...]
    order_by: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedRows:
        """Filter the rows, preserving their slice assignments."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_columns(self, **columns: RunningColumn) -> OrderedRows:
        """Add columns computed over each row's preceding or following rows."""
        slice_keys = [*self.group_by, _SLICE]
        new_cols = {
            name: column.combine(
                column.fold(column.value).over(
                    _build_window_spec(column, slice_keys, self.order_by)
                ),
                col(f"_outside.{name}"),
            )
            for name, column in columns.items()
        }
        # Safe to broadcast: only one group can span each boundary, so at most two rows per slice.
        cross_slice = broadcast(self._beyond_the_cuts(columns))
        joined = self.sliced.join(cross_slice, slice_keys, "left")
        return replace(
            self,
            sliced=joined.withColumns(new_cols).select(*self.sliced.columns, *new_cols),
        )

    def _beyond_the_cuts(self, columns: dict[str, RunningColumn]) -> DataFrame:
        """Aggregate the other slices' contribution to each slice of a multi-slice group."""
        sort_key = struct(*self.order_by)
        partial_aggs = self.sliced.groupBy(*self.group_by, _SLICE).agg(
            *(
                column.summarize(sort_key).alias(name)
                for name, column in columns.items()
            )
        )
        cross_slice = [
            column.fold(col(name))
            .over(_build_window_spec(column, self.group_by, [_SLICE]))
            .alias(name)
            for name, column in columns.items()
        ]
        slice_count = count("*").over(Window.partitionBy(*self.group_by))
        return (
            partial_aggs.withColumns(
                {"_outside": struct(*cross_slice), "_pieces": slice_count}
            )
            .where(col("_pieces") > 1)
            .select(*self.group_by, _SLICE, "_outside")
        )


def range_partition_rows(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> OrderedRows:
    """Range-partition ``df`` in ascending order by non-null columns that form a unique key.

    Spark chooses the range boundaries by sampling, so the result is materialized: a retried task
    must see the same slice assignment for every row.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    return OrderedRows(sliced, tuple(group_by), tuple(order_by))


def top_per_group(
    df: DataFrame, group_by: str, order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so at most ``top_n``
    rows per task and group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= top_n)


def _build_window_spec(
    column: RunningColumn, partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    """Build a window over all preceding rows, reversing the sort if ``column`` looks ahead."""
    ordering = [desc(name) if column.looks_ahead else asc(name) for name in order_by]
    window = Window.partitionBy(*partition_by).orderBy(*ordering)
    return window.rowsBetween(Window.unboundedPreceding, -1)
