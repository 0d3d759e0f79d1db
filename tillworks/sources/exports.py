"""Parse the CSV files of full exports, resolving columns from each file's own header.

Spark's CSV reader maps the columns of all files in a folder by position, tolerates malformed
quoting and cannot distinguish an empty field from a missing one. The loader must handle all three
cases, so it works on numbered lines: ``file_id``, ``line_no``, ``export_no``, ``table_name`` and
``line_text``, from the landing table ``export_lines`` or from ``csv_files.read_export_folder``.

Line 1 of a file is its header and every other non-empty line is a record. The headers become a
small lookup table of column positions per file. Joining it to the records allows all files of all
tables to be parsed in a single pass, with large files split across tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, expr, when

from tillworks.functions.coercion import from_text
from tillworks.functions.parsing import split_csv_line
from tillworks.operators.frames import spread, with_pushdown_barrier
from tillworks.schema import CSV_TABLES, FILE_ORDER, Table
from tillworks.storage.scratch import materialize

EXPORT_TABLE_KEY = ("export_no", "table_name")


def tables_with_files(lines: DataFrame) -> DataFrame:
    """Return each ``export_no`` and ``table_name`` that has a file, even one without records."""
    return lines.select("export_no", "table_name").distinct()


def export_contents(lines: DataFrame) -> dict[int, set[str]]:
    """Map each export to the warehouse tables it has files for, oldest export first."""
    csv_table_name = when(_is_in_tables(CSV_TABLES), col("table_name"))
    tables_by_export = (
        tables_with_files(lines).groupBy("export_no").agg(collect_set(csv_table_name))
    )
    return {
        export_no: set(tables)
        for export_no, tables in sorted(tables_by_export.collect())
    }


def record_lines(lines: DataFrame, tables: Sequence[Table] = CSV_TABLES) -> DataFrame:
    """Return the lines that belong to ``tables``, excluding headers and empty lines."""
    return lines.where(_is_in_tables(tables)).where("line_no > 1 AND line_text <> ''")


def raw_records(lines: DataFrame, tables: Sequence[Table] = CSV_TABLES) -> DataFrame:
    """Parse the records of ``tables`` into ``fields``, an array of raw strings in schema order.

    ``fields`` is null for a malformed record: one with invalid quoting or a missing field for any
    of its table's columns.
    """
    return _map_fields(lines, tables, "fields", lambda index, cell: cell)


def checked_records(
    lines: DataFrame, tables: Sequence[Table] = CSV_TABLES
) -> DataFrame:
    """Parse the records of ``tables`` into validated ``values``, in schema order.

    Valid values are normalized (``007`` becomes ``7``, a price of ``11`` becomes ``11.00``) and
    invalid ones become null. ``reason`` is null for a valid record, ``malformed`` for a record
    without ``values``, and ``bad_value`` otherwise. ``id`` and ``text_key`` hold copies of the
    unique key values, where the table has them.
    """

    def normalize_cell(index: int, cell: str) -> str:
        fields = {
            table: table.fields[index] for table in tables if index < len(table.fields)
        }
        return _case_by_table(
            {table: f"string({from_text(cell, fields[table])})" for table in fields}
        )

    reason = """CASE
        WHEN values IS NULL THEN 'malformed'
        WHEN exists(values, value -> value IS NULL) THEN 'bad_value'
    END"""
    id_expr = _case_by_table(
        {table: "bigint(values[0])" for table in CSV_TABLES if table.key.name == "id"}
    )
    return _map_fields(lines, tables, "values", normalize_cell).withColumns(
        {"reason": expr(reason), "id": expr(id_expr), "text_key": text_key("values")}
    )


def typed_records(lines: DataFrame) -> DataFrame:
    """Parse all records into typed columns, so that every table can be written in a single pass.

    A column is null if its value is invalid or the record's table does not have it. ``reason`` is
    the same as in ``checked_records``.
    """
    conversions = defaultdict(dict)
    for table in CSV_TABLES:
        for index, field in enumerate(table.fields):
            conversions[field.name][table] = from_text(f"fields[{index}]", field)
    typed_columns = [
        f"{_case_by_table(per_table)} AS {name}"
        for name, per_table in conversions.items()
    ]
    null_checks = {
        table: " IS NULL OR ".join(table.columns) + " IS NULL" for table in CSV_TABLES
    }
    reason = f"CASE WHEN malformed THEN 'malformed' WHEN {_case_by_table(null_checks)} THEN 'bad_value' END"
    return (
        raw_records(lines)
        .selectExpr(
            *EXPORT_TABLE_KEY,
            *FILE_ORDER,
            "fields IS NULL AS malformed",
            *typed_columns,
        )
        .selectExpr(*EXPORT_TABLE_KEY, *FILE_ORDER, *conversions, f"{reason} AS reason")
    )


def stage_records(lines: DataFrame) -> DataFrame:
    """Materialize ``checked_records``, partitioned by table so each can be read separately."""
    return materialize(
        checked_records(lines).drop("line_text"), partition_by=["table_name"]
    )


def typed_rows(records: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Filter ``checked_records`` to ``table``; select ``extra_columns`` and its typed columns."""
    columns = [
        f"CAST(values[{index}] AS {field.type.simpleString()}) AS {field.name}"
        for index, field in enumerate(table.fields)
    ]
    return records.where(_is_in_tables([table])).selectExpr(*extra_columns, *columns)


def text_key(array_col: str) -> Column:
    """Extract a record's country code, slug or email from its ``fields`` or ``values`` array."""
    keyed_tables = [table for table in CSV_TABLES if table.text_key]
    key_indices = {table: table.columns.index(table.text_key) for table in keyed_tables}
    return expr(
        _case_by_table(
            {table: f"{array_col}[{index}]" for table, index in key_indices.items()}
        )
    )


def duplicate_text_key_reason() -> Column:
    """Return the reason code for a record with a duplicate ``text_key``."""
    has_unique_column = _is_in_tables([table for table in CSV_TABLES if table.unique])
    return when(has_unique_column, "repeated_unique").otherwise("repeated_key")


def column_names() -> Column:
    """Return an array of the column names that correspond to a record's ``values``."""
    arrays = {
        table: f"array({', '.join(map(repr, table.columns))})" for table in CSV_TABLES
    }
    return expr(_case_by_table(arrays))


def _case_by_table(expressions: Mapping[Table, str]) -> str:
    """Build a SQL CASE on ``table_name``, with one branch per distinct expression."""
    tables_by_expr = defaultdict(list)
    for table, sql in expressions.items():
        tables_by_expr[sql].append(repr(table.name))
    branches = (
        f"WHEN table_name IN ({', '.join(tables_by_expr[sql])}) THEN {sql}"
        for sql in tables_by_expr
    )
    return f"CASE {' '.join(branches)} END"


def _is_in_tables(tables: Sequence[Table]) -> Column:
    return col("table_name").isin([table.name for table in tables])


def _map_fields(
    lines: DataFrame,
    tables: Sequence[Table],
    output_col: str,
    build_expr: Callable[[int, str], str],
) -> DataFrame:
    """Parse records into the array ``output_col``, applying ``build_expr``'s SQL to each cell."""
    header_positions = materialize(
        _parse_header_positions(lines.where(_is_in_tables(tables)))
    )
    indices = range(max(len(table.fields) for table in tables))
    parsed = (
        spread(record_lines(lines, tables), *FILE_ORDER)
        .join(header_positions, "file_id", "left")
        .withColumn("cells", expr(split_csv_line("line_text")))
        .selectExpr(
            "*",
            *(
                f"get(cells, get(positions, {index})) AS cell_{index}"
                for index in indices
            ),
        )
    )
    elements = ", ".join(build_expr(index, f"cell_{index}") for index in indices)
    array_expr = f"""CASE WHEN size(cells) > array_max(positions)
        THEN slice(array({elements}), 1, size(positions))
    END"""
    return with_pushdown_barrier(parsed, output_col, array_expr).select(
        *lines.columns, output_col
    )


def _parse_header_positions(lines: DataFrame) -> DataFrame:
    """Return the column ``positions`` for each file whose header has all required columns.

    If a header has duplicate names, the last occurrence is used.
    """
    last_position = "int(size(names) - array_position(reverse(names), name))"
    return (
        lines.where("line_no = 1")
        .withColumns(
            {"names": expr(split_csv_line("line_text")), "wanted": column_names()}
        )
        .where("array_size(array_except(wanted, names)) = 0")
        .selectExpr(
            "file_id", f"transform(wanted, name -> {last_position}) AS positions"
        )
    )
