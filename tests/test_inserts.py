"""Test validated inserts against a row-by-row reference. The invalid records are synthetic."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.made_up import INVALID_FILES, VALID_EXPORT
from tests.metrics import collect_operator_metrics, get_scan_row_counts
from tests.support import export_lines, query, sample_data, sorted_rows, write_shop
from tillworks.operators.frames import small_frame
from tillworks.plain_sql import with_shared_ctes
from tillworks.plans.upkeep.inserts import insert_rows, warehouse_checked_insert
from tillworks.schema import CSV_TABLES, TEXT
from tillworks.storage.warehouse import Warehouse

NEW_FILES = [
    ("categories", "id,slug,name\n,new,A\n0,NEW,B\n50,other,C\n-0,last,D"),
    (
        "orders",
        "id,user_id,order_date,total_amount\n,1,2025-01-01,5\n00,1,2025-01-01,5",
    ),
    ("orders", "id,user_id,order_date,total_amount\n,9,2025-01-01,5"),
    (
        "order_items",
        "id,order_id,product_id,quantity,unit_price\n,4,1,1,5\n,5,1,1,5\n ,1,1,1,5",
    ),
    (
        "shipping_regions",
        "country_code,region,shipping_zone,estimated_days\nQE,,,1\nqé,,,1\nZ,,,1",
    ),
]


def fold(value):
    decomposed = unicodedata.normalize("NFD", value.casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def expected_value_error(table, raw_values, typed_values):
    if raw_values is None:
        return "MALFORMED"
    cells = [
        cell
        for cell in zip(table.fields, raw_values, typed_values)
        if cell[1] or cell[0].name != "id"
    ]
    if any(field.type != TEXT and not raw for field, raw, _ in cells):
        return "NULL_VALUE"
    return "BAD_VALUE" if any(value is None for _, _, value in cells) else None


def reference_insert_results(data_dir):
    statement = """-- with: sound_exports
        SELECT table_name, export_no = oldest, file_id, line_no, fields, typed
        FROM export_outcomes NATURAL JOIN export_records,
            (SELECT min(export_no) AS oldest FROM export_lines)
        WHERE export_no > oldest OR export_no IN (FROM sound_exports)
        ORDER BY export_no > oldest, file_id, line_no
    """
    records = query(data_dir, with_shared_ctes(statement))
    keys = defaultdict(set)
    results = []
    for table in CSV_TABLES:
        seen, pending_auto_ids = set(), []
        for _, is_initial, *position, raw_values, typed_values in (
            row for row in records if row[0] == table.name
        ):
            outcome = expected_value_error(table, raw_values, typed_values)
            row = (
                {}
                if outcome
                else dict(
                    zip(table.columns, (fold(value or "") for value in typed_values))
                )
            )
            needs_id = not is_initial and row.get("id") in ("", "0")
            if (
                row
                and not is_initial
                and any(
                    row[fk.name] not in keys[fk.parent] for fk in table.foreign_keys
                )
            ):
                outcome = "NO_PARENT"
            checks = {
                "KEY_TAKEN": not needs_id and table.key.name,
                "UNIQUE_TAKEN": table.unique,
            }
            for violation, column in checks.items():
                if column and not outcome:
                    outcome = violation if (column, row[column]) in seen else None
                    seen.add((column, row[column]))
            if not outcome and needs_id:
                pending_auto_ids.append(position)
                continue
            keys[table.name] |= set() if outcome else {row[table.key.name]}
            results += (
                []
                if is_initial
                else [(*position, table.name, outcome or "ADDED", None)]
            )
        for position in pending_auto_ids:
            new_id = max([0, *map(int, keys[table.name])]) + 1
            keys[table.name].add(str(new_id))
            results.append((*position, table.name, "ADDED", new_id))
    return sorted(results)


@pytest.mark.parametrize(
    "oldest", [list(VALID_EXPORT.items()), INVALID_FILES], ids=["sound", "broken"]
)
def test_outcomes_match_reference_and_rerun_is_idempotent(spark, tmp_path, oldest):
    lines = export_lines(
        {1: oldest, 2: NEW_FILES + INVALID_FILES, 3: list(VALID_EXPORT.items())}
    )
    data_dir = write_shop(tmp_path / "data", export_lines=lines)
    target = str(tmp_path / "target")
    expected = reference_insert_results(data_dir)
    row_counts = []
    for _ in range(2):
        assert (
            sorted_rows(warehouse_checked_insert(spark, data_dir, target)) == expected
        )
        warehouse = Warehouse(spark, target)
        row_counts.append({name: warehouse.read(name).count() for name in warehouse})
    assert row_counts[0] == row_counts[1]
    assert row_counts[0]["insert_quarantine"] == sum(
        row[3] != "ADDED" for row in expected
    )


def test_sample_exports_match_reference(spark):
    data_dir = sample_data("sf0.01")
    assert sorted_rows(
        warehouse_checked_insert(spark, data_dir)
    ) == reference_insert_results(data_dir)


def test_single_table_insert_handles_defaults_auto_ids_and_failed_publish(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_tables()
    base_schema = "file_id long, line_no long, product_id long"
    order_items_df = small_frame(
        spark,
        [(1, 1, 7, 7, 2, "19.995"), (1, 2, 7, 7, None, "1"), (1, 3, 7, 7, 2**31, "1")],
        f"{base_schema}, order_id long, quantity long, unit_price string",
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Warehouse, "publish", lambda *_: 1 / 0)
        insert_rows(warehouse, {"order_items": order_items_df})
    assert Warehouse(spark, warehouse.root).read("order_items").isEmpty()

    insert_rows(warehouse, {"order_items": order_items_df})
    details_df = small_frame(
        spark, [(2, 1, 7, 5), (2, 2, 8, None)], f"{base_schema}, stock int"
    )
    insert_rows(warehouse, {"product_details": details_df})
    assert sorted_rows(warehouse.read("order_items")) == [(1, 7, 7, 2, Decimal(20))]
    assert sorted_rows(warehouse.read("product_details")) == [(7, 5, 0, 0)]
    rejected_df = warehouse.read("insert_quarantine").select(
        "file_id", "line_no", "outcome"
    )
    assert sorted_rows(rejected_df) == [
        (1, 2, "NULL_VALUE"),
        (1, 3, "BAD_VALUE"),
        (2, 2, "NULL_VALUE"),
    ]

    # Replaying identical rows is a no-op, but a changed row at the same file and line is new.
    insert_rows(warehouse, {"order_items": order_items_df.fillna({"quantity": 3})})
    assert sorted_rows(warehouse.read("order_items").select("id", "quantity")) == [
        (1, 2),
        (2, 3),
    ]


@pytest.fixture
def insert_orders(spark, tmp_path, like_a_cluster):
    """Return an insert job for 500 orders: 300 IDs, some duplicated or existing, and a null ID."""
    value_exprs = [
        "1L AS user_id",
        "DATE '2025-01-01' AS order_date",
        "5.00 AS total_amount",
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace({"orders": spark.range(1, 100).selectExpr("id", *value_exprs)})
    position_exprs = ["1L AS file_id", "id AS line_no"]
    incoming_df = spark.range(500).selectExpr(
        *position_exprs, "if(id = 0, NULL, id % 300 + 1) AS id", *value_exprs
    )

    def job():
        insert_rows(warehouse, {"orders": incoming_df})
        return warehouse.read("orders")

    return job


def test_incoming_rows_are_scanned_twice_for_keys_and_once_per_output(insert_orders):
    assert get_scan_row_counts(insert_orders).count(500) == 5


def test_incoming_rows_are_shuffled_once_for_key_checks(insert_orders):
    shuffle_counts = collect_operator_metrics(
        insert_orders, "Exchange", "shuffleRecordsWritten"
    )
    # The other large shuffle contains only the keys and their source positions.
    assert sum(count > 300 for count in shuffle_counts) == 2


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(
    spark, tmp_path, like_a_cluster
):
    schema = "id long, slug string, name string"
    existing_rows = [(None, None, "x"), (1, "a", "x"), (1, "b", "x")]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace({"categories": small_frame(spark, existing_rows, schema)})
    incoming_rows = [
        (1, 1, "c"),
        (2, 1, None),
        (3, 2, None),
        (4, 2, "d"),
        (4, 2, "d"),
        (5, 2, "e"),
    ]
    incoming_rows += [(6, 99, "Á"), (7, None, "e"), (8, 0, "E"), (9, 0, "f")]
    incoming_df = small_frame(
        spark,
        [(1, *row, "x") for row in incoming_rows],
        f"file_id long, line_no long, {schema}",
    )
    insert_rows(warehouse, {"categories": incoming_df})
    assert sorted_rows(
        warehouse.read("insert_outcomes").drop("file_id", "table_name")
    ) == [
        *[(1, "KEY_TAKEN", None)] * 2,
        *[(2, "NULL_VALUE", None)] * 2,
        (3, "NULL_VALUE", None),
        *[(4, "ADDED", None)] * 2,
        (5, "KEY_TAKEN", None),
        (6, "UNIQUE_TAKEN", None),
        (7, "ADDED", 3),
        (8, "UNIQUE_TAKEN", None),
        (9, "ADDED", 4),
    ]
    insert_rows(warehouse, {"categories": incoming_df.limit(0)})
    inserted_df = warehouse.read("categories").where("id > 1").drop("name")
    assert sorted_rows(inserted_df) == [(2, "d"), (2, "d"), (3, "e"), (4, "f")]
    assert warehouse.read("insert_quarantine").count() == 8
