"""Streaming ingestion of order line CSV files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from tillworks.functions.money import line_revenue, money_sum_or_zero
from tillworks.schema import ORDER_ITEMS
from tillworks.sources.csv_files import (
    to_csv_lines,
    extract_partition_value,
    read_text_lines,
)
from tillworks.sources.exports import checked_records, typed_rows
from tillworks.storage.scratch import materialize, output_folder
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tillworks.streaming.sinks import BatchLog

_LINEAGE = ("file_id", "export_no")
_LINEAGE_COLUMNS = "file_id bigint, export_no int"
_REJECTION = ("file_path", "line_no", "line_text", "reason")
_REJECTION_COLUMNS = "file_path string, line_no bigint, line_text string, reason string"


def ingest_order_line_files(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each file under ``landing_dir`` exactly once, parsing it with its own header.

    Valid records are appended to ``order_items`` and invalid ones to ``quarantine``; key
    constraints are not checked. Files must be fully written when they appear. Producers can supply
    lineage through ``export_no=<number>`` and ``file_id=<number>`` partition directories; the file
    ID defaults to a hash of the path.
    Returns the loaded and rejected record counts and the loaded revenue for each file.
    """
    output_dir = output_folder(spark, target_dir)
    order_items_ddl = f"{_LINEAGE_COLUMNS}, {ORDER_ITEMS.schema.toDDL()}"
    order_items = BatchLog(spark, f"{output_dir}/order_items", order_items_ddl)
    quarantine = BatchLog(
        spark, f"{output_dir}/quarantine", f"{_LINEAGE_COLUMNS}, {_REJECTION_COLUMNS}"
    )

    def process_batch(text: DataFrame, batch_id: int) -> None:
        records = materialize(_labelled_records(text))
        is_valid = col("reason").isNull()
        order_items.add(
            typed_rows(records.where(is_valid), ORDER_ITEMS, *_LINEAGE), batch_id
        )
        quarantine.add(
            records.where(~is_valid).select(*_LINEAGE, *_REJECTION), batch_id
        )

    run_stream(
        read_text_lines(pace.reader(spark), landing_dir),
        process_batch,
        output_dir,
        pace,
    )
    return (
        order_items.read()
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .groupBy(*_LINEAGE)
        .agg(
            count("id").alias("loaded"),
            count("reason").alias("refused"),
            money_sum_or_zero(line_revenue()).alias("revenue"),
        )
    )


def _labelled_records(text: DataFrame) -> DataFrame:
    """Validate a micro-batch and add lineage columns, retaining raw text only for invalid rows."""
    # Order lines have no string columns, so an unclosed quote invalidates only its own line.
    lines = to_csv_lines(text).withColumn("table_name", lit(ORDER_ITEMS.name))
    return checked_records(lines, [ORDER_ITEMS]).withColumns(
        {
            "file_id": coalesce(
                extract_partition_value("file_id"), xxhash64("file_path")
            ),
            "export_no": extract_partition_value("export_no").cast("int"),
            "line_text": when(col("reason").isNotNull(), col("line_text")),
        }
    )
