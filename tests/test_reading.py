"""Test read-only SQL queries and column profiling on a loaded warehouse."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.made_up import generate_edge_case_shop
from tests.support import query, rows, sorted_rows, write_shop
from tillworks.cli import main
from tillworks.errors import SourceError, StatementNotAllowedError
from tillworks.plans.quality.warehouse_checks import warehouse_column_profile
from tillworks.plans.reports.statements import query_warehouse
from tillworks.schema import TABLES
from tillworks.storage.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace({"orders": spark.range(3)})
    return warehouse


def test_query_is_read_only_and_isolated_from_later_appends(
    spark, warehouse, tmp_path, capsys
):
    paths_before = sorted(tmp_path.rglob("*"))
    result_df = query_warehouse(
        spark, warehouse.root, "SELECT id FROM orders ORDER BY id DESC;"
    )
    assert main(["sql", warehouse.root, "describe orders"], spark) == 0
    assert "bigint" in capsys.readouterr().out
    assert sorted(
        tmp_path.rglob("*")
    ) == paths_before and not spark.catalog.tableExists("orders")
    warehouse.append("orders", spark.range(9))
    assert rows(result_df) == [(2,), (1,), (0,)]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO orders VALUES (1)",
        "WITH one AS (SELECT 1) INSERT OVERWRITE orders SELECT * FROM one",
        "FROM orders INSERT INTO orders SELECT id",
        "SELECT 1; DROP TABLE orders",
        "EXECUTE IMMEDIATE 'TRUNCATE TABLE orders'",
    ],
)
def test_write_statements_are_rejected(spark, warehouse, statement):
    with pytest.raises(StatementNotAllowedError):
        query_warehouse(spark, warehouse.root, statement)
    assert warehouse.read("orders").count() == 3


def test_missing_warehouse_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="no warehouse"):
        query_warehouse(spark, str(tmp_path), "SELECT 1")


def test_column_profile_matches_brute_force(spark, tmp_path):
    data = write_shop(tmp_path, **generate_edge_case_shop() | {"categories": []})
    expected = []
    for name, table in TABLES.items():
        for column in table.columns:
            values = sorted(
                value for (value,) in query(data, f"SELECT {column} FROM shop_{name}")
            )
            [(mode, mode_count)] = Counter(values).most_common(1) or [(None, 0)]
            formatted_stats = (
                map(str, (values[0], values[-1], mode)) if values else [None] * 3
            )
            expected.append(
                (
                    name,
                    column,
                    len(values),
                    len(set(values)),
                    *formatted_stats,
                    mode_count,
                )
            )
    assert sorted_rows(warehouse_column_profile(spark, data)) == sorted(expected)


def test_column_profile_handles_nulls_duplicates_and_extreme_values(spark, tmp_path):
    min_long, max_long = -(2**63), 2**63 - 1
    orders = [(min_long, None, "0001-01-01", "-0.05")] * 2 + [
        (max_long, None, None, "9999999999.99")
    ]
    categories = [(9, None, ""), (10, "a", ""), (None, "B", None)]
    data = write_shop(tmp_path, orders=orders, categories=categories)
    assert sorted_rows(
        warehouse_column_profile(spark, data).where("row_count > 0")
    ) == [
        ("categories", "id", 3, 3, None, "10", None, 1),
        ("categories", "name", 3, 2, None, "", "", 2),
        ("categories", "slug", 3, 3, None, "a", None, 1),
        ("orders", "id", 3, 2, str(min_long), str(max_long), str(min_long), 2),
        ("orders", "order_date", 3, 2, None, "0001-01-01", "0001-01-01", 2),
        ("orders", "total_amount", 3, 2, "-0.05", "9999999999.99", "-0.05", 2),
        ("orders", "user_id", 3, 1, None, None, None, 3),
    ]
