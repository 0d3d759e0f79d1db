"""Adding rows to any of the shop's tables under all the rules that a database would apply."""

from __future__ import annotations

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillworks.functions.coercion import from_text
from tillworks.operators.frames import union_all
from tillworks.operators.integrity import (
    assign_ids,
    get_max_id,
    reject_key_conflicts,
    with_exists_flag,
)
from tillworks.plans.loading.refresh import (
    OLDEST_EXPORT,
    apply_export,
    check_exports,
    report_rejections,
)
from tillworks.schema import CSV_TABLES, FILE_ORDER, TABLES, TEXT, Table
from tillworks.session import map_concurrently
from tillworks.sources import exports
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, scratch_scope
from tillworks.storage.warehouse import Version, Warehouse

OUTCOMES_TABLE = "insert_outcomes"
QUARANTINE_TABLE = "insert_quarantine"


def insert_rows(
    warehouse: Warehouse, incoming: Mapping[str, DataFrame], foreign_keys: bool = False
) -> None:
    """Atomically append the valid ``incoming`` rows to their tables.

    Each row has a ``file_id`` and ``line_no``, which identify and order it, plus its table's columns,
    either typed or as strings. Columns with defaults may be omitted, and an ``id`` that is omitted,
    null or 0 is assigned the next available id. An optional ``reason`` column marks rows as already
    rejected. With ``foreign_keys``, parent rows must already exist or be inserted in the same call.

    Each row's outcome is logged to ``insert_outcomes``, and rejected rows are written with their
    values to ``insert_quarantine``. Rows with the same file position and values as a previously
    processed row are skipped, so reruns are idempotent.
    """
    warehouse.ensure(*TABLES.values())
    versions = {name: warehouse.version(name) for name in TABLES}
    outcome_dfs: list[DataFrame] = []

    def stage_inserts(name: str) -> Version:
        table = TABLES[name]
        df = _filter_unprocessed(
            warehouse, name, _cast_and_validate(table, incoming[name])
        )
        for key in table.foreign_keys if foreign_keys else []:
            parent_df = warehouse.read_version(versions[key.parent])
            df = with_exists_flag(
                df, key.name, parent_df, TABLES[key.parent].key.name, "has_parent"
            )
            reason = coalesce("reason", when(~col("has_parent"), "NO_PARENT"))
            df = df.withColumn("reason", reason).drop("has_parent")
        accepted_df, outcomes_df = _resolve_inserts(
            table, materialize(df), warehouse.read(name)
        )
        outcome_dfs.append(outcomes_df)
        return warehouse.stage_append(name, accepted_df)

    sorter = TopologicalSorter(
        {
            name: [
                key.parent
                for key in TABLES[name].foreign_keys
                if key.parent in incoming
            ]
            for name in incoming
        }
    )
    sorter.prepare()
    with scratch_scope(warehouse.spark):
        while ready := sorter.get_ready():
            versions |= map_concurrently(warehouse.spark, stage_inserts, ready)
            sorter.done(*ready)
        all_outcomes_df = union_all(outcome_dfs)
        logs = {
            OUTCOMES_TABLE: all_outcomes_df.drop("offered").fillna(
                {"outcome": "ADDED"}
            ),
            QUARANTINE_TABLE: all_outcomes_df.where("outcome <> 'ADDED'"),
        }
        staged = {
            name: warehouse.stage_append(name, logs[name], ["digest"]) for name in logs
        }
    warehouse.publish(staged | {name: versions[name] for name in incoming})


def warehouse_checked_insert(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Load the oldest export, then insert records from later exports with all constraints enforced.

    The initial load is skipped if the target already has its tables. Returns the outcome of every
    record submitted to the target so far, along with its generated id, if any.
    """
    warehouse = Warehouse(spark, target_dir)
    with scratch_scope(spark):
        lines = Shop(spark, source).table("export_lines")
        if not any(table.name in warehouse for table in CSV_TABLES):
            initial_exports = check_exports(warehouse, lines, OLDEST_EXPORT)
            report_rejections(warehouse, initial_exports)
            for export in initial_exports:
                apply_export(warehouse, export)
        later_lines = lines.where(
            col("export_no").isin(list(exports.export_contents(lines))[1:])
        )
        malformed_text = when(col("fields").isNull(), col("line_text"))
        records = exports.raw_records(later_lines).withColumn(
            "line_text", malformed_text
        )
        records = materialize(records, partition_by=["table_name"])
        incoming = {
            table.name: _to_incoming_rows(records, table) for table in CSV_TABLES
        }
        insert_rows(warehouse, incoming, foreign_keys=True)
    return warehouse.read(OUTCOMES_TABLE)


def _to_incoming_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return a table's raw records as string columns, converting empty numbers and dates to null."""
    column_exprs = [
        (
            f"fields[{index}] AS {field.name}"
            if field.type == TEXT
            else f"nullif(fields[{index}], '') AS {field.name}"
        )
        for index, field in enumerate(table.fields)
    ]
    reason = "if(fields IS NULL, 'MALFORMED', NULL) AS reason"
    table_records = records.where(col("table_name") == table.name)
    return table_records.selectExpr(*FILE_ORDER, *column_exprs, "line_text", reason)


def _filter_unprocessed(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    if OUTCOMES_TABLE not in warehouse:
        return df
    processed_df = warehouse.read(OUTCOMES_TABLE, "digest bigint").where(
        col("table_name") == name
    )
    return df.join(processed_df, [*FILE_ORDER, "digest"], "left_anti")


def _cast_and_validate(table: Table, df: DataFrame) -> DataFrame:
    """Cast rows to the table's schema and set a rejection ``reason`` for missing or invalid values."""
    cast_exprs = {}
    null_conditions = []
    invalid_conditions = []
    for field in table.fields:
        default = "NULL" if field.default is None else field.default
        text_expr = f"string({field.name if field.name in df.columns else default})"
        cast_exprs[field.name] = from_text(text_expr, field)
        invalid_conditions.append(
            f"{text_expr} IS NOT NULL AND typed.{field.name} IS NULL"
        )
        if field.name != "id":
            null_conditions.append(f"{text_expr} IS NULL")
    reason = f"""CASE
        WHEN {" OR ".join(null_conditions)} THEN 'NULL_VALUE' WHEN {" OR ".join(invalid_conditions)} THEN 'BAD_VALUE'
    END"""
    typed_struct = struct(*(expr(sql).alias(name) for name, sql in cast_exprs.items()))
    if "reason" in df.columns:
        reason = f"coalesce(reason, {reason})"
    raw_struct = struct(*sorted(df.drop("reason").columns))
    validated_df = df.withColumn("typed", typed_struct).select(
        *FILE_ORDER,
        "typed.*",
        expr(reason).alias("reason"),
        raw_struct.alias("offered"),
        xxhash64(raw_struct.cast("string")).alias("digest"),
    )
    return (
        validated_df.withColumn("id", nullif("id", lit(0)))
        if "id" in cast_exprs
        else validated_df
    )


def _resolve_inserts(
    table: Table, df: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Check key constraints and assign ids; return the rows to insert and the outcomes of all rows.

    The ``outcome`` is null for accepted rows.
    """
    df = reject_key_conflicts(df, stored, table.key.name, FILE_ORDER, "KEY_TAKEN")
    if table.unique:
        df = reject_key_conflicts(
            materialize(df), stored, table.unique, FILE_ORDER, "UNIQUE_TAKEN"
        )

    is_accepted = col("reason").isNull()
    explicit_id = col("id") if table.key.name == "id" else lit(0)
    needs_id = is_accepted & explicit_id.isNull()
    # Collect the metrics needed for id assignment while the rows are materialized.
    id_metrics = Observation()
    any_needs_id = bool_or(needs_id)
    max_id = F.max(when(is_accepted, explicit_id))
    df = materialize(
        df.observe(id_metrics, any_needs_id.alias("wanted"), max_id.alias("highest"))
    )

    accepted_df = df.where(is_accepted).select(*FILE_ORDER, "digest", *table.columns)
    outcome_key_cols = [*FILE_ORDER, lit(table.name).alias("table_name"), "digest"]
    outcomes_df = df.where(~needs_id).select(
        *outcome_key_cols,
        col("reason").alias("outcome"),
        lit(None).cast("bigint").alias("new_id"),
        to_json("offered").alias("offered"),
    )
    if id_metrics.get["wanted"]:
        accepted_df = assign_ids(
            accepted_df,
            FILE_ORDER,
            max(get_max_id(stored), id_metrics.get["highest"] or 0),
        )
        new_ids_df = accepted_df.where("assigned").select(
            *outcome_key_cols, col("id").alias("new_id")
        )
        outcomes_df = outcomes_df.unionByName(new_ids_df, allowMissingColumns=True)
    return accepted_df, outcomes_df
