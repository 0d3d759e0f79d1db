"""Validate the values and keys of the CSV exports. Each check parses the lines once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, posexplode, when

from tillworks.functions.text import fold_case_and_accents
from tillworks.operators.frames import union_all
from tillworks.operators.integrity import find_duplicate_values
from tillworks.schema import CSV_TABLES, TEXT
from tillworks.sources import exports
from tillworks.sources.exports import EXPORT_TABLE_KEY
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize


def check_value_types(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values that are unparsable, out of range or too long, per export and column."""
    return (
        exports.checked_records(Shop(spark, source).table("export_lines"))
        .select(*EXPORT_TABLE_KEY, posexplode("values").alias("place", "value"))
        .groupBy(*EXPORT_TABLE_KEY, "place")
        .agg(
            count("*").alias("checked"),
            count_if(col("value").isNull()).alias("invalid"),
        )
        .withColumn("column_name", get(exports.column_names(), "place"))
        .select(*EXPORT_TABLE_KEY, "column_name", "checked", "invalid")
    )


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys within each export and table.

    Ids are compared numerically; country codes are compared ignoring case and accents.
    """
    records = exports.checked_records(Shop(spark, source).table("export_lines"))
    code_keyed_tables = [table.name for table in CSV_TABLES if table.key.type == TEXT]
    code = when(col("table_name").isin(code_keyed_tables), col("text_key"))
    keys = materialize(records.select(*EXPORT_TABLE_KEY, "id", code.alias("code")))
    return union_all(
        find_duplicate_values(keys, key, EXPORT_TABLE_KEY).select(
            *EXPORT_TABLE_KEY,
            col(key).cast("string").alias("key_value"),
            "record_count",
        )
        for key in ("id", "code")
    )


def check_unique_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate emails and slugs within each export, ignoring case and accents."""
    lines = Shop(spark, source).table("export_lines")
    return (
        exports.raw_records(lines, [table for table in CSV_TABLES if table.unique])
        .where(col("fields").isNotNull())
        .groupBy(*EXPORT_TABLE_KEY, exports.text_key("fields").alias("spelling"))
        .agg(count("*").alias("records"))
        .groupBy(*EXPORT_TABLE_KEY, fold_case_and_accents("spelling").alias("compared"))
        .agg(
            F.min("spelling").alias("unique_value"),
            F.sum("records").alias("record_count"),
            count("*").alias("spellings"),
        )
        .where(col("record_count") > 1)
        .drop("compared")
    )
