"""Load the valid records of an export and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillworks.operators.frames import small_frame
from tillworks.operators.integrity import reject_duplicates
from tillworks.schema import CSV_TABLES, FILE_ORDER
from tillworks.sources import exports
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch
from tillworks.storage.warehouse import Warehouse

REJECTION_REASONS = ("malformed", "bad_value", "repeated_key", "repeated_unique")


@releasing_scratch
def csv_load_with_quarantine(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Load the valid records of every export instead of rejecting an export for one bad record.

    A record is quarantined if it is malformed, has an invalid value, or duplicates the key, email
    or slug of an earlier record. The seven typed tables and the ``quarantine`` table, which holds
    each rejected line and its reason, are partitioned by ``export_no`` and overwrite the output of
    earlier runs. Returns the record counts by outcome for each export and table.
    """
    lines = Shop(spark, source).table("export_lines")
    records = exports.stage_records(lines)
    rejected_records = materialize(_find_rejected_records(records))
    valid_records = records.join(rejected_records, list(FILE_ORDER), "left_anti")
    tables = {
        table.name: exports.typed_rows(valid_records, table, "export_no")
        for table in CSV_TABLES
    }
    quarantine = lines.join(rejected_records, list(FILE_ORDER))
    Warehouse(spark, target_dir).replace(
        {**tables, "quarantine": quarantine}, ["export_no"]
    )

    counts = (
        records.drop("reason")
        .join(rejected_records, list(FILE_ORDER), "left")
        .groupBy(*exports.EXPORT_TABLE_KEY)
        .agg(
            count("*").alias("records_read"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            count_if(col("reason").isNull()).alias("loaded"),
        )
    )
    exported_tables = exports.tables_with_files(lines).where(
        col("table_name").isin(list(tables))
    )
    report = exported_tables.join(
        counts, list(exports.EXPORT_TABLE_KEY), "left"
    ).fillna(0)
    # Safe to collect: at most seven rows per export.
    return small_frame(spark, report.collect(), report.schema.toNullable().toDDL())


def _find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the file position and ``reason`` of each rejected record. Only keys are shuffled."""
    flagged = reject_duplicates(
        records, "id", FILE_ORDER, lit("repeated_key"), exports.EXPORT_TABLE_KEY
    )
    # Tables without a text key need no further checks, and they hold nearly all the records.
    pending_or_rejected = materialize(
        flagged.where("reason IS NOT NULL OR text_key IS NOT NULL").drop("values")
    )
    flagged = reject_duplicates(
        pending_or_rejected,
        "text_key",
        FILE_ORDER,
        exports.duplicate_text_key_reason(),
        exports.EXPORT_TABLE_KEY,
    )
    return flagged.where("reason IS NOT NULL").select(*FILE_ORDER, "reason")
