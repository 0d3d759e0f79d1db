"""Full refresh of the warehouse from a CSV export, replacing all seven tables atomically.

One pass stages the exports as typed, unpublished tables, and one query validates them. Loading a
valid export then only publishes its staged tables, so no row is written twice.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, lit, struct, when

from tillworks.operators.frames import small_frame, union_all
from tillworks.operators.integrity import find_duplicate_values
from tillworks.schema import CSV_TABLES, FILE_ORDER, PRODUCT_DETAILS, TABLES
from tillworks.session import map_concurrently
from tillworks.sources import exports
from tillworks.sources.exports import EXPORT_TABLE_KEY
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import releasing_scratch, scratch_path, scratch_scope
from tillworks.storage.warehouse import Version, Warehouse

log = logging.getLogger(__name__)

ALL_EXPORTS = slice(None)
OLDEST_EXPORT = slice(1)
NEWEST_EXPORT = slice(-1, None)

_FINDING_COLUMNS = (
    "export_no int, table_name string, reason string, records bigint, example string"
)
_STEP_COLUMNS = "export_no int, table_name string, outcome string, records_read bigint, row_count bigint"


class Finding(NamedTuple):
    """A reason to reject an export, with the number of affected records and an example."""

    export_no: int
    table_name: str
    reason: str
    records: int = 0
    example: str | None = None


@dataclass(frozen=True)
class CheckedExport:
    """An export's staged tables and validation findings; it is valid if ``problems`` is empty."""

    export_no: int
    tables: dict[str, Version]
    problems: list[Finding]


def check_exports(
    warehouse: Warehouse, lines: DataFrame, export_slice: slice = ALL_EXPORTS
) -> list[CheckedExport]:
    """Stage and validate the exports in ``lines`` selected by ``export_slice``, oldest first.

    Orphaned rows do not cause an export to be rejected; ``check_foreign_keys`` reports them.
    """
    tables_by_export = exports.export_contents(lines)
    export_numbers = list(tables_by_export)[export_slice]
    with scratch_scope(warehouse.spark):
        records = exports.typed_records(
            lines.where(col("export_no").isin(export_numbers))
        )
        staged = warehouse.stage(
            "export_tables", records, partition_by=EXPORT_TABLE_KEY
        )
    findings = _validate_records(warehouse.read_version(staged)) + [
        Finding(export_no, table.name, "no_file")
        for export_no in export_numbers
        for table in CSV_TABLES
        if table.name not in tables_by_export[export_no]
    ]

    def build_checked_export(export_no: int) -> CheckedExport:
        export = warehouse.partition(staged, "export_no", export_no)
        tables = {
            table.name: warehouse.partition(export, "table_name", table.name).showing(
                table.columns
            )
            for table in CSV_TABLES
        }
        return CheckedExport(
            export_no, tables, [f for f in findings if f.export_no == export_no]
        )

    return [build_checked_export(export_no) for export_no in export_numbers]


def report_rejections(
    warehouse: Warehouse, checked_exports: list[CheckedExport]
) -> None:
    """Log the export rejection reasons and write them to the ``export_refusals`` table."""
    findings = [finding for export in checked_exports for finding in export.problems]
    for finding in findings:
        log.warning(
            "export %d is refused: %s has %s (%d records, such as %s)", *finding
        )
    warehouse.replace(
        {"export_refusals": small_frame(warehouse.spark, findings, _FINDING_COLUMNS)}
    )


def apply_export(warehouse: Warehouse, export: CheckedExport) -> bool:
    """Publish a valid export and truncate the old product details; return whether it was valid."""
    if export.problems:
        return False
    empty_details = warehouse.stage_empty(PRODUCT_DETAILS.name, PRODUCT_DETAILS.schema)
    warehouse.publish({**export.tables, PRODUCT_DETAILS.name: empty_details})
    return True


def export_refusal_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return each export's rejection reasons with examples, as a dry run that persists nothing."""
    with scratch_scope(spark):
        staging = Warehouse(spark, scratch_path(spark))
        checked_exports = check_exports(
            staging, Shop(spark, source).table("export_lines")
        )
    findings = [finding for export in checked_exports for finding in export.problems]
    return small_frame(spark, findings, _FINDING_COLUMNS)


@releasing_scratch
def csv_full_refresh(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Apply each export in turn to a warehouse that starts as a copy of the shop's tables.

    Returns, per export and table, whether the export was LOADED or REFUSED, how many records it
    had for the table, and how many rows the table held afterwards.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    warehouse.seed(shop.warehouse_tables())
    lines = shop.table("export_lines")
    checked_exports = check_exports(warehouse, lines)
    report_rejections(warehouse, checked_exports)
    counts = exports.record_lines(lines).groupBy(*EXPORT_TABLE_KEY).count().collect()
    records_read = Counter(
        {(export_no, name): count for export_no, name, count in counts}
    )
    report_rows, row_counts = [], None
    for export in checked_exports:
        is_loaded = apply_export(warehouse, export)
        if is_loaded or row_counts is None:
            row_counts = map_concurrently(
                spark, lambda name: warehouse.read(name).count(), TABLES
            )
        export_number, outcome = export.export_no, "LOADED" if is_loaded else "REFUSED"
        report_rows += [
            (
                export_number,
                name,
                outcome,
                records_read[export_number, name],
                row_counts[name],
            )
            for name in TABLES
        ]
    return small_frame(spark, report_rows, _STEP_COLUMNS)


def _validate_records(records: DataFrame) -> list[Finding]:
    """Return at most four findings per export and table: two for values and two for keys."""
    first_position = F.min(struct(*FILE_ORDER))
    example = format_string(
        "file %d line %d", first_position["file_id"], first_position["line_no"]
    )
    invalid_summary = (
        records.where(col("reason").isNotNull())
        .groupBy(*EXPORT_TABLE_KEY, "reason")
        .agg(F.count("*").alias("records"), example.alias("example"))
    )
    text_keys = [(table.name, table.text_key) for table in CSV_TABLES if table.text_key]
    text_key = coalesce(
        *(when(col("table_name") == name, col(key)) for name, key in text_keys)
    )
    findings = [
        invalid_summary,
        _summarize_duplicates(records, "id", lit("repeated_key")),
        _summarize_duplicates(
            records.withColumn("text_key", text_key),
            "text_key",
            exports.duplicate_text_key_reason(),
        ),
    ]
    return sorted(Finding(*row) for row in union_all(findings).collect())


def _summarize_duplicates(records: DataFrame, key: str, reason: Column) -> DataFrame:
    return (
        find_duplicate_values(records, key, within=EXPORT_TABLE_KEY)
        .groupBy(*EXPORT_TABLE_KEY, reason.alias("reason"))
        .agg(
            F.sum("record_count").alias("records"),
            F.min(key).cast("string").alias("example"),
        )
    )
