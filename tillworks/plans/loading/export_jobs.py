"""Inspect the CSV exports without loading them."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, min_by, struct, when

from tillworks.operators.frames import small_frame
from tillworks.operators.integrity import null_columns
from tillworks.schema import CSV_TABLES, FILE_ORDER, ORDERS, USERS
from tillworks.sources import exports
from tillworks.sources.shop import Shop, Source


def csv_scan_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return every user record as raw strings, mapped to columns by its file's header."""
    records = exports.raw_records(Shop(spark, source).table("export_lines"), [USERS])
    return records.select(
        *FILE_ORDER,
        "export_no",
        col("fields").isNull().alias("malformed"),
        *(get("fields", index).alias(name) for index, name in enumerate(USERS.columns)),
    )


def coerce_order_types(spark: SparkSession, source: Source) -> DataFrame:
    """Cast every well-formed order record to its declared types and list the columns that fail."""
    records = exports.checked_records(
        Shop(spark, source).table("export_lines"), [ORDERS]
    )
    typed_orders = exports.typed_rows(
        records.where(col("values").isNotNull()), ORDERS, *FILE_ORDER
    )
    return typed_orders.withColumn("bad_columns", null_columns(ORDERS.columns))


def export_change_set(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive exports.

    Only the first valid record per id is used, and values are compared by their declared types.
    Each record is joined to both comparisons its export is part of, so one pass covers all exports.
    """
    lines = Shop(spark, source).table("export_lines")
    comparisons = small_frame(
        spark,
        (
            (export_no, newer, export_no == newer)
            for older, newer in pairwise(exports.export_contents(lines))
            for export_no in (older, newer)
        ),
        "export_no int, comparison int, is_new boolean",
    )
    position = struct(*FILE_ORDER)
    old, new = col("old"), col("new")
    changed_rows = (
        exports.checked_records(
            lines, [table for table in CSV_TABLES if table.key.name == "id"]
        )
        .where(col("reason").isNull())
        # Rebalance first: deduplication sorts all rows in a task, and an input split is too large.
        .withColumn("record", F.hash("table_name", "id"))
        .select("record", *exports.EXPORT_TABLE_KEY, *FILE_ORDER, "id", "values")
        .hint("rebalance", "record")
        .join(comparisons, "export_no")
        .groupBy("comparison", "table_name", "id")
        .agg(
            min_by("values", when(~col("is_new"), position)).alias("old"),
            min_by("values", when(col("is_new"), position)).alias("new"),
        )
        .where(~old.eqNullSafe(new))
    )
    changed_columns = F.filter(
        exports.column_names(), lambda _, index: old[index] != new[index]
    )
    change_type = (
        when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    return changed_rows.select(
        col("comparison").alias("export_no"),
        "table_name",
        "id",
        change_type.alias("change_type"),
        when(change_type == "UPDATE", array_join(changed_columns, ",")).alias(
            "changed_columns"
        ),
    )
