"""Test the output and idempotency of jobs that modify warehouse tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.made_up import generate_edge_case_shop
from tests.metrics import get_scan_row_counts
from tests.support import (
    STATEMENTS,
    add_parquet_file,
    assert_matches_sql,
    query,
    sorted_rows,
    write_shop,
)
from tillworks.functions.dates import order_month
from tillworks.operators.frames import small_frame
from tillworks.operators.sales_totals import sales_totals
from tillworks.plans.analytics.sales import sales_fact_build
from tillworks.plans.loading.enrichment import product_details_upsert
from tillworks.plans.loading.refresh import csv_full_refresh
from tillworks.plans.quality.warehouse_checks import check_foreign_keys, orphan_cascade
from tillworks.plans.upkeep.orders import (
    monthly_sales_refresh,
    order_bulk_append,
    order_total_repair,
    order_upsert,
)
from tillworks.plans.upkeep.routine import warehouse_upkeep
from tillworks.plans.upkeep.users import user_intake
from tillworks.sources.shop import Shop
from tillworks.storage.warehouse import Warehouse

TABLES = generate_edge_case_shop(seed=11)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("data"), **TABLES)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def stop(*_):
    raise InterruptedError("stopped by the test")


@pytest.mark.parametrize(
    "job", [order_upsert, product_details_upsert], ids=["orders", "details"]
)
def test_upsert_is_idempotent(spark, data, target, job):
    first_df = job(spark, data, target)
    rerun_df = job(spark, data, target)
    assert {row.action for row in first_df.collect()} == {
        "INSERTED",
        "UPDATED",
        "UNCHANGED",
    }
    assert sorted_rows(rerun_df) == sorted_rows(
        first_df.withColumn("action", lit("UNCHANGED"))
    )


def test_interrupted_upsert_preserves_existing_rows(spark, data, target, monkeypatch):
    order_total_repair(spark, data, target)
    rows_before = sorted_rows(Warehouse(spark, target).read("orders"))
    monkeypatch.setattr(Warehouse, "publish", stop)
    with pytest.raises(InterruptedError):
        order_upsert(spark, data, target)
    assert sorted_rows(Warehouse(spark, target).read("orders")) == rows_before


def test_bulk_append_is_idempotent(spark, data, target):
    row_count = order_bulk_append(spark, data, target).collect()[-1].rows_after
    rerun_df = order_bulk_append(spark, data, target)
    assert {(row.appended, row.rows_after) for row in rerun_df.collect()} == {
        (0, row_count)
    }
    ids = [row.id for row in Warehouse(spark, target).read("orders").collect()]
    assert len(ids) == len(set(ids)) == row_count > len(TABLES["orders"])


def test_repair_preserves_all_orders_and_audit_trail(spark, data, target):
    changes = sorted_rows(order_total_repair(spark, data, target))
    assert order_total_repair(spark, data, target).isEmpty()
    warehouse = Warehouse(spark, target)
    assert sorted_rows(warehouse.read("order_total_audit")) == changes
    new_totals = {order_id: new_total for order_id, _, new_total, _ in changes}
    assert sorted_rows(warehouse.read("orders")) == [
        (order_id, user_id, order_date, new_totals.get(order_id, total))
        for order_id, user_id, order_date, total in TABLES["orders"]
    ]


def test_incremental_monthly_summary_matches_full_recompute(spark, tmp_path, target):
    messages = TABLES["incoming_orders"]
    data = write_shop(
        tmp_path / "data", orders=TABLES["orders"], incoming_orders=messages[:70]
    )
    monthly_sales_refresh(spark, data, target)
    add_parquet_file(data, "incoming_orders", messages[70:])
    monthly_sales_refresh(spark, data, target)
    expected = query(data, STATEMENTS["monthly_sales_refresh"])
    assert sorted_rows(monthly_sales_refresh(spark, data, target)) == sorted(
        (month, count, revenue, count, revenue, mean)
        for month, _, _, count, revenue, mean in expected
        if count
    )


def filter_raw_input(spark, data, table_name, condition):
    """Return the shop's warehouse tables plus one raw input table filtered by `condition`."""
    shop = Shop(spark, data)
    return shop.warehouse_tables() | {
        table_name: shop.table(table_name).where(condition)
    }


def assert_summary_is_fresh(spark, target):
    warehouse = Warehouse(spark, target)
    expected_df = sales_totals(warehouse.read("orders"), order_month())
    assert sorted_rows(warehouse.read("monthly_sales")) == sorted_rows(expected_df)


def test_interleaved_jobs_with_late_messages_match_single_run(
    spark, data, target, tmp_path
):
    for month, job in (
        (9, monthly_sales_refresh),
        (8, order_upsert),
        (7, monthly_sales_refresh),
    ):
        source = filter_raw_input(
            spark, data, "incoming_orders", f"month(sent_at) = {month}"
        )
        job(spark, source, target)
        order_total_repair(spark, source, target)
        monthly_sales_refresh(spark, source, target)
        assert_summary_is_fresh(spark, target)
    baseline_target = str(tmp_path / "at once")
    order_upsert(spark, data, baseline_target)
    order_total_repair(spark, data, baseline_target)
    actual, expected = (
        sorted_rows(Warehouse(spark, root).read("orders"))
        for root in (target, baseline_target)
    )
    assert actual == expected

    csv_full_refresh(spark, data, target)
    monthly_sales_refresh(spark, data, target)
    assert_summary_is_fresh(spark, target)


def test_late_pages_do_not_overwrite_newer_details(spark, data, target):
    for condition in ("month(fetched_at) > 7", "month(fetched_at) = 7"):
        merged_df = product_details_upsert(
            spark, filter_raw_input(spark, data, "feed_pages", condition), target
        )
    expected = query(data, STATEMENTS["product_details_upsert"])
    assert sorted_rows(merged_df.drop("action")) == sorted(row[:-1] for row in expected)


def test_repair_uses_order_lines_from_target_warehouse(spark, data, target):
    schema = "id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"
    target_lines_df = small_frame(spark, [(1, 5, 1, 2, Decimal("49.50"))], schema)
    Warehouse(spark, target).replace({"order_items": target_lines_df})
    changes_df = order_total_repair(spark, data, target)
    assert sorted_rows(changes_df.select("order_id", "new_total")) == [(5, 99)]


def test_upkeep_recovers_from_interruption_and_is_idempotent(
    spark, data, target, monkeypatch
):
    Warehouse(spark, target).seed(Shop(spark, data).warehouse_tables())
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "publish", stop)
        warehouse_upkeep(spark, data, target)
    assert sorted_rows(Warehouse(spark, target).read("orders")) == TABLES["orders"]
    for _ in range(2):
        assert_matches_sql(
            warehouse_upkeep(spark, data, target), STATEMENTS["warehouse_upkeep"], data
        )


@pytest.mark.parametrize("months", [[7], [7, 8, 9]], ids=["one run", "three runs"])
def test_upkeep_aggregates_order_lines_once(spark, tmp_path, like_a_cluster, months):
    lines = [(line_id, line_id % 5, 1, 1, "1.00") for line_id in range(77)]
    messages = [
        (month, f"2025-0{month}-01 00:00:00", 1, 1, "2025-01-01", 9) for month in months
    ]
    orders = [(order_id, 1, "2025-01-01", 9) for order_id in range(5)]
    data = write_shop(
        tmp_path, orders=orders, order_items=lines, incoming_orders=messages
    )
    # Expect two scans: one aggregates the order lines, the other copies them into the new warehouse.
    assert (
        get_scan_row_counts(lambda: warehouse_upkeep(spark, data)).count(len(lines))
        == 2
    )


def test_subsequent_runs_repair_and_audit_edge_case_orders(spark, tmp_path, target):
    # Synthetic edge cases: a null id, a duplicate id, a null total and a sum that overflows.
    order_date = "2025-01-01"
    july = "2025-07-01 00:00:00"
    august = "2025-08-01 00:00:00"
    existing_orders = [(None, 1), (1, 1), (1, 2), (2, None), (3, 3), (4, 4)]
    lines = [
        (None, 1, 7),
        (1, 2, 5),
        (2, 1, 20),
        (3, 2**31 - 1, 999),
        (4, 1, 40),
        (5, 1, 50),
    ]
    messages = [
        (august, 4, 41),
        (july, 4, 42),
        (july, 1, 11),
        (july, 3, 33),
        (july, 5, 55),
    ]
    messages += [(july, 6, 66), (july, None, 77), (july, 2, None)]
    data = write_shop(
        tmp_path / "data",
        orders=[
            (order_id, 1, order_date, total) for order_id, total in existing_orders
        ],
        order_items=[
            (i, order_id, 1, *qty_and_price)
            for i, (order_id, *qty_and_price) in enumerate(lines)
        ],
        incoming_orders=[
            (i, sent_at, key, 1, order_date, total)
            for i, (sent_at, key, total) in enumerate(messages)
        ],
    )
    warehouse_upkeep(spark, data, target)
    warehouse = Warehouse(spark, target)
    totals = sorted_rows(warehouse.read("orders").select("id", "total_amount"))
    assert totals == [
        (None, 1),
        (1, 10),
        (1, 10),
        (2, 20),
        (3, 33),
        (4, 40),
        (5, 50),
        (6, 66),
    ]
    audit_rows = sorted_rows(
        warehouse.read("order_total_audit").select("order_id", "old_total")
    )
    assert audit_rows == [(1, 1), (1, 2), (1, 11), (1, 11), (4, 41), (5, 55)]
    assert_summary_is_fresh(spark, target)

    # The next run includes late-arriving lines, even if no new message references their order.
    warehouse.append("order_items", warehouse.read("order_items").where("order_id = 2"))
    warehouse_upkeep(spark, data, target)
    assert (
        Warehouse(spark, target).read("orders").where("id = 2").first().total_amount
        == 40
    )


def test_interrupted_user_intake_resumes_without_duplicates(
    spark, data, target, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "append", stop)
        user_intake(spark, data, target)
    user_intake(spark, data, target)
    outcomes_df = user_intake(spark, data, target)
    assert_matches_sql(outcomes_df, STATEMENTS["user_intake"], data)
    added_ids = [
        row.user_id for row in outcomes_df.where("outcome = 'ADDED'").collect()
    ]
    warehouse = Warehouse(spark, target)
    stored_ids = sorted(row.id for row in warehouse.read("users").collect())
    assert stored_ids == sorted({user[0] for user in TABLES["users"]} | set(added_ids))
    assert warehouse.read("user_quarantine").count() == outcomes_df.count() - len(
        added_ids
    )


def test_cascade_quarantines_all_orphans_without_data_loss(spark, data, target):
    report_df = orphan_cascade(spark, data, target)
    assert check_foreign_keys(spark, target).isEmpty()
    warehouse = Warehouse(spark, target)
    valid_df = warehouse.read("order_items")
    quarantine_df = warehouse.read("order_items_quarantine")
    assert {row.reason for row in quarantine_df.collect()} == {"orphan", "cascaded"}
    assert (
        sorted_rows(valid_df.union(quarantine_df.drop("reason")))
        == TABLES["order_items"]
    )
    assert (
        report_df.where("table_name = 'order_items'").first().rows_after
        == valid_df.count()
    )


def test_month_filter_prunes_fact_table_partitions(spark, data, target, capsys):
    for _ in range(2):
        assert sales_fact_build(spark, data, target).count() == len(
            TABLES["order_items"]
        )
    fact_df = Warehouse(spark, target).read("sales_fact")
    assert not fact_df.where("order_month IS NULL").isEmpty()
    fact_df.where("order_month = DATE '2024-06-01'").explain("formatted")
    assert "PartitionFilters: [isnotnull(order_month" in capsys.readouterr().out
