"""Helpers for building and combining DataFrames and for tuning their execution plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

_SMALL_BYTES_PER_CORE = 4 << 20
_KEY_RANGES = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or status rows, with the given DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only when both sides of the join come
    directly from a shuffle, and an aggregate already partitioned by the key is not reshuffled.
    Wrapping its key in an identity expression that Spark cannot optimize away forces that shuffle.
    """
    join_keys = [on] if isinstance(on, str) else on
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def near(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Filter ``df`` to a few ranges covering the values in ``keys``, on integer or date columns.

    Unlike a join condition, these range predicates are pushed down to Parquet, which skips the
    files and pages outside them. Every row that matches a key is kept.
    """
    for column in columns:
        is_date = keys.schema[column].dataType == DateType()
        numeric_expr = f"unix_date({column})" if is_date else column
        key_values = keys.selectExpr(f"bigint({numeric_expr}) AS number").dropna()
        bounds = (F.min("number"), F.max("number"))
        min_key, max_key = key_values.agg(*bounds).first()
        if min_key is None:
            return df.limit(0)
        bucket_width = (max_key - min_key) // _KEY_RANGES + 1
        ranges = (
            key_values.groupBy(expr(f"number div {bucket_width}"))
            .agg(*bounds)
            .collect()
        )
        to_sql = ("date_from_unix_date({})" if is_date else "{}").format
        predicates = (
            f"{column} >= {to_sql(low)} AND {column} <= {to_sql(high)}"
            for _, low, high in ranges
        )
        df = df.where(" OR ".join(predicates))
    return df


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A few files, each possibly a single unsplittable row group, would leave most cores idle. Inputs
    that Spark estimates to be larger are returned unchanged, as are streams, whose size is unknown.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or _estimate_input_bytes(df) > cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(cores, *partition_cols)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the source tables of ``df`` fit within the broadcast join threshold."""
    return (
        _estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_pushdown_barrier(df: DataFrame, name: str, sql_expr: str) -> DataFrame:
    """Add a column so that later filters reuse its value instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference in the filter, but it cannot push a filter below a generator it depends on.
    """
    return df.withColumn(name, expr(sql_expr)).withColumn(
        name, expr(f"explode(array({name}))")
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source tables of ``df`` from plan statistics, without running it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
