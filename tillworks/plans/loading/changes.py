"""Load successive exports incrementally by applying only the changes between them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tillworks.operators.controls import verify_tables
from tillworks.operators.frames import small_frame
from tillworks.operators.integrity import normalize_key
from tillworks.plans.loading.refresh import (
    CheckedExport,
    check_exports,
    report_rejections,
)
from tillworks.schema import CSV_TABLES, TABLES, Table
from tillworks.session import map_concurrently
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, scratch_path, scratch_scope
from tillworks.storage.warehouse import Version, Warehouse

_CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")
_REPORT_COLUMNS = (
    "export_no int, table_name string, outcome string, inserted bigint, updated bigint, "
    "deleted bigint, row_count bigint, control_total decimal(38,2)"
)


def apply_export_change_set(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Sync the stored tables to each valid export in order, using inserts, updates and deletes.

    The seven tables end up the same as after a full refresh, but unchanged tables are skipped and
    insert-only changes are appended, so streaming reads of those tables continue. Product details
    are preserved. Each export is applied atomically across all seven tables; ``export_refusals``
    records the rejection reasons. Returns the change counts, stored row count and control total
    for each export and table.
    """
    warehouse = Warehouse(spark, target_dir)
    warehouse.ensure(*CSV_TABLES)
    report_rows = []
    with scratch_scope(spark):
        staging = Warehouse(spark, scratch_path(spark))
        checked_exports = check_exports(
            staging, Shop(spark, source).table("export_lines")
        )
        report_rejections(warehouse, checked_exports)
        for export in checked_exports:
            outcome = "REFUSED" if export.problems else "APPLIED"
            counts = (
                {} if export.problems else _apply_changes(warehouse, staging, export)
            )
            table_stats = verify_tables(
                {name: warehouse.read(name) for name in export.tables}
            )
            for name, row_count, _, total in table_stats.collect():
                change_counts = (
                    counts.get(name, Counter())[change] for change in _CHANGE_TYPES
                )
                report_rows.append(
                    (export.export_no, name, outcome, *change_counts, row_count, total)
                )
    return small_frame(spark, report_rows, _REPORT_COLUMNS)


def diff_table(table: Table, stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return each ``change`` from ``stored`` to ``wanted``, with the ``old`` and ``new`` row."""
    sides = [
        df.select(
            normalize_key(df, table.key.name).alias("key"),
            struct(*table.columns).alias(side),
        )
        for side, df in (("old", stored), ("new", wanted))
    ]
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "INSERT").when(new.isNull(), "DELETE").otherwise("UPDATE")
    )
    changed_rows = sides[0].join(sides[1], "key", "full").where(~old.eqNullSafe(new))
    return changed_rows.select(change_type.alias("change"), "old", "new")


def _apply_changes(
    warehouse: Warehouse, staging: Warehouse, export: CheckedExport
) -> dict[str, Counter]:
    """Publish the changes of a valid export and return their counts by table and change type."""
    counts = {}

    def stage_changes(name: str) -> Version:
        table, stored = TABLES[name], warehouse.read(name)
        changes = materialize(
            diff_table(table, stored, staging.read_version(export.tables[name]))
        )
        counts[name] = Counter(dict(changes.groupBy("change").count().collect()))
        upserts = changes.where("change <> 'DELETE'").select("new.*")
        if not counts[name]:
            return warehouse.version(name)
        if counts[name].keys() == {"INSERT"}:
            return warehouse.stage_append(name, upserts)
        stale_keys = changes.where("change <> 'INSERT'").select(f"old.{table.key.name}")
        unchanged_rows = stored.join(stale_keys, table.key.name, "left_anti")
        return warehouse.stage(name, unchanged_rows.unionByName(upserts))

    warehouse.publish(map_concurrently(warehouse.spark, stage_changes, export.tables))
    return counts
