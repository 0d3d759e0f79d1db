"""Row counts and control totals for reconciling loaded or copied tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from tillworks.operators.frames import union_all
from tillworks.schema import MONEY_SUM, TABLES

_CHECKSUM_BUCKETS = 4096


def control_totals(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return each table's ``row_count`` and ``control_total`` (its control expression, summed)."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST(zeroifnull(sum({control_expr})) AS {MONEY_SUM.simpleString()}) AS control_total",
        )
        for name, (df, control_expr) in tables.items()
    )


def verify_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each warehouse table's row count, control total and ``status`` (OK or EMPTY)."""
    totals = control_totals(
        {name: (df, TABLES[name].control) for name, df in tables.items()}
    )
    status = when(col("row_count") > 0, "OK").otherwise("EMPTY")
    return totals.select(
        "table_name", "row_count", status.alias("status"), "control_total"
    )


def count_differing_rows(source: DataFrame, target: DataFrame) -> int:
    """Count the rows in either table that have no counterpart in the other.

    Rows are hashed into buckets, and only the buckets whose checksums differ are compared row by
    row. An exact copy is therefore verified in two scans, without shuffling either table.
    """
    signed_rows = (
        source.withColumn("_side", lit(1))
        .unionByName(target.withColumn("_side", lit(-1)))
        .withColumn("_hash", xxhash64(*source.columns))
        .withColumn("_bucket", pmod("_hash", lit(_CHECKSUM_BUCKETS)))
    )
    mismatch_expr = "sum(_side) != 0 OR sum(_side * shiftright(_hash, 32)) != 0 OR bit_xor(_hash) != 0"
    mismatched = (
        signed_rows.groupBy("_bucket")
        .agg(expr(mismatch_expr).alias("_differs"))
        .where("_differs")
    )
    bucket_ids = [row["_bucket"] for row in mismatched.collect()]
    if not bucket_ids:
        return 0
    by_row = signed_rows.where(col("_bucket").isin(bucket_ids)).groupBy(source.columns)
    return (
        by_row.agg(F.sum("_side").alias("_surplus"))
        .agg(F.sum(F.abs("_surplus")))
        .first()[0]
    )
