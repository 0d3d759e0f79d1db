"""Helpers for building small test datasets and comparing job results with reference SQL."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.plain_sql import load_statements
from tillworks.schema import RAW_SCHEMAS, TABLES

FILE_NAMES = {name: f"shop_{name}" for name in TABLES} | {
    name: name for name in RAW_SCHEMAS
}
STATEMENTS = load_statements()


def sample_data(scale: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def arrow_schema(name: str) -> pa.Schema:
    schema = (
        TABLES[name].schema if name in TABLES else StructType.fromDDL(RAW_SCHEMAS[name])
    )
    return to_arrow_schema(schema)


def add_parquet_file(
    folder: Path | str, name: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append a Parquet file to a table; dates, timestamps and decimals may be given as strings."""
    if not isinstance(rows, pa.Table):
        schema = arrow_schema(name)
        columns = list(zip(*rows, strict=True)) or [()] * len(schema)
        string_columns = [
            [None if value is None else str(value) for value in column]
            for column in columns
        ]
        rows = pa.table(
            [pa.array(values, pa.string()) for values in string_columns], schema.names
        ).cast(schema)
    table_dir = Path(folder, f"{FILE_NAMES[name]}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(rows, path, row_group_size=2000)


def write_shop(folder: Path, **tables: Iterable[Sequence] | pa.Table) -> str:
    """Write a shop dataset to ``folder``; omitted tables are written empty."""
    for name in FILE_NAMES:
        add_parquet_file(folder, name, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def generate_shop(folder: Path, **statements: str) -> str:
    """Write a shop dataset whose tables are the results of the given DuckDB statements."""
    tables = {}
    for name, statement in statements.items():
        string_table = duckdb.sql(
            f"SELECT COLUMNS(*)::VARCHAR FROM ({statement})"
        ).to_arrow_table()
        tables[name] = string_table.rename_columns(arrow_schema(name).names).cast(
            arrow_schema(name)
        )
    return write_shop(folder, **tables)


def export_lines(exports: Mapping[int, Sequence[tuple[str, str]]]) -> list[tuple]:
    """Build ``export_lines`` table rows from exports given as (table name, file content) pairs."""
    files = [
        (export_no, *file) for export_no, export in exports.items() for file in export
    ]
    return [
        (file_id, line_no, export_no, table_name, line)
        for file_id, (export_no, table_name, content) in enumerate(files, 1)
        for line_no, line in enumerate(content.split("\n"), 1)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for file_name in FILE_NAMES.values():
        path = Path(data_dir, f"{file_name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(file_name)
    return connection


def query(data_dir: str, statement: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(statement).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    return _sort_nulls_first(rows(df))


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and values match the SQL, and row order if it specifies one."""
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not re.search(r"^ORDER BY", statement, re.MULTILINE):
        actual_rows = _sort_nulls_first(actual_rows)
        expected_rows = _sort_nulls_first(expected_rows)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_nulls_first(tuples: list[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
