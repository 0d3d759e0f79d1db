"""Test the side effects of the loading jobs: persisted tables, rejected data and error reports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.made_up import (
    INVALID_FILES,
    VALID_EXPORT,
    build_sample_exports,
    generate_edge_case_shop,
    build_feed_page,
    make_fake_urlopen,
)
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    export_lines,
    sorted_rows,
    write_shop,
)
from tillworks.errors import ExportRefusedError, FeedUnreachableError, FetchFailedError
from tillworks.plans.loading.build import (
    load_from_files,
    raw_to_stockout_risk,
    warehouse_build,
    warehouse_restart,
)
from tillworks.plans.loading.changes import apply_export_change_set
from tillworks.plans.loading.enrichment import product_enrichment
from tillworks.plans.loading.quarantine import csv_load_with_quarantine
from tillworks.plans.loading.refresh import csv_full_refresh
from tillworks.plans.reports.business import best_sellers
from tillworks.schema import CSV_TABLES, TABLES
from tillworks.sources.feed_client import http_transport
from tillworks.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def broken_export(tmp_path_factory):
    files = [
        file for file in VALID_EXPORT.items() if file[0] != "shipping_regions"
    ] + INVALID_FILES
    tables = generate_edge_case_shop() | {"export_lines": export_lines({5: files})}
    return write_shop(tmp_path_factory.mktemp("broken"), **tables)


def read_warehouse_table(spark, target, table_name):
    return Warehouse(spark, str(target)).read(table_name)


@pytest.mark.parametrize(
    "job",
    [warehouse_build, warehouse_restart, raw_to_stockout_risk, csv_full_refresh]
    + [apply_export_change_set],
    ids=lambda job: job.__name__,
)
def test_invalid_export_changes_nothing_and_records_rejection_reasons(
    spark, broken_export, tmp_path, job
):
    result_df = job(spark, broken_export, str(tmp_path))
    assert_matches_sql(result_df, STATEMENTS[job.__name__], broken_export)
    assert sorted_rows(
        read_warehouse_table(spark, tmp_path, "export_refusals").drop("export_no")
    ) == [
        ("categories", "bad_value", 1, "file 8 line 5"),
        ("categories", "repeated_key", 2, "1"),
        ("categories", "repeated_unique", 4, "Fresh"),
        ("countries", "bad_value", 1, "file 7 line 3"),
        ("countries", "repeated_key", 2, "QE"),
        ("order_items", "bad_value", 1, "file 15 line 2"),
        ("order_items", "malformed", 2, "file 13 line 2"),
        ("orders", "bad_value", 2, "file 12 line 2"),
        ("orders", "malformed", 1, "file 11 line 2"),
        ("products", "bad_value", 1, "file 10 line 3"),
        ("products", "repeated_key", 2, "1"),
        ("shipping_regions", "no_file", 0, None),
        ("users", "bad_value", 1, "file 9 line 4"),
        ("users", "malformed", 2, "file 9 line 5"),
        ("users", "repeated_unique", 2, "NOÉ@example.com"),
    ]


def test_restarted_load_matches_uninterrupted_load(spark, tmp_path):
    data_dir = write_shop(tmp_path / "data", **generate_edge_case_shop())
    warehouse_restart(spark, data_dir, str(tmp_path / "restarted"))
    warehouse_build(spark, data_dir, str(tmp_path / "unbroken"))
    for name, table in TABLES.items():
        restarted, uninterrupted = (
            read_warehouse_table(spark, tmp_path / run, name)
            .toArrow()
            .sort_by(table.key.name)
            for run in ("restarted", "unbroken")
        )
        assert restarted.equals(uninterrupted)


def test_incremental_load_matches_full_refresh_and_is_idempotent(spark, tmp_path):
    data_dir = write_shop(tmp_path / "data", export_lines=build_sample_exports())
    apply_export_change_set(spark, data_dir, str(tmp_path / "changed"))
    csv_full_refresh(spark, data_dir, str(tmp_path / "refreshed"))
    latest_dir = write_shop(
        tmp_path / "newest",
        export_lines=[row for row in build_sample_exports() if row[2] == 7],
    )
    rerun_df = apply_export_change_set(spark, latest_dir, str(tmp_path / "changed"))
    assert (
        sorted_rows(rerun_df.select("inserted", "updated", "deleted"))
        == [(0, 0, 0)] * 7
    )
    for table in CSV_TABLES:
        incremental, full_refresh = (
            read_warehouse_table(spark, tmp_path / run, table.name)
            .toArrow()
            .sort_by(table.key.name)
            for run in ("changed", "refreshed")
        )
        assert incremental.equals(full_refresh)


def test_load_from_files_handles_feed_outage_and_missing_files(spark, tmp_path):
    for folder, table_names in (("whole", VALID_EXPORT), ("partial", ["orders"])):
        (tmp_path / folder).mkdir()
        for name in table_names:
            (tmp_path / folder / f"{name}.csv").write_text(
                VALID_EXPORT[name], encoding="utf-8"
            )
    target = str(tmp_path / "warehouse")
    transport = http_transport(pause=0, connections=1, open_url=make_fake_urlopen())

    def load(folder, feed_path):
        url = f"https://feed.example/{feed_path}"
        return load_from_files(
            spark, str(tmp_path / folder), url, target, "store", transport
        )

    with pytest.raises(FeedUnreachableError):
        load("whole", "down/2")
    with pytest.raises(FetchFailedError, match="no readable page at offset 30"):
        load("whole", "gap/40")
    assert spark.table("store.products").count() == 5
    assert spark.table("store.product_details").isEmpty()

    statuses = {
        row.table_name: row.status for row in load("whole", "steady/2").collect()
    }
    assert statuses == dict.fromkeys(TABLES, "OK") | {"shipping_regions": "EMPTY"}
    with pytest.raises(ExportRefusedError):
        load("partial", "steady/2")
    details = sorted_rows(spark.table("store.product_details"))
    assert details == [(1, 1, Decimal("4.50"), 0), (2, 2, Decimal("4.50"), 0)]
    assert tuple(best_sellers(spark, target).first()) == (4, "Stray", 7)


def test_refresh_from_csv_files_matches_landed_exports(spark, tmp_path):
    landed_dir = write_shop(tmp_path / "landed", export_lines=build_sample_exports())
    csv_dir = write_shop(tmp_path / "on_disk")
    for file_id, _, export_no, table_name, line in build_sample_exports():
        folder = tmp_path / "on_disk" / "exports" / f"export_no={export_no}"
        folder.mkdir(parents=True, exist_ok=True)
        with open(
            folder / f"{table_name}-{file_id}.csv", "a", encoding="utf-8"
        ) as file:
            print(line, file=file)
    assert_matches_sql(
        csv_full_refresh(spark, csv_dir), STATEMENTS["csv_full_refresh"], landed_dir
    )


def test_fetch_is_applied_atomically_or_records_failure_cause(spark, tmp_path):
    bodies = {
        1: build_feed_page(
            2, {"id": 1, "stock": 5, "rating": 4}, {"id": 99, "stock": None}
        ),
        2: build_feed_page(
            2, {"id": 1, "rating": 4.495}, {"id": 2, "stock": 1}, {"id": 2, "stock": 2}
        ),
        3: build_feed_page(
            2, {"id": 1, "stock": 7}, {"id": 2, "stock": None, "weight": "heavy"}
        ),
        4: build_feed_page(2, {"id": 1, "stock": 8}, {"stock": 8}),
        5: build_feed_page(31, {"id": 1, "stock": 9}),
        6: None,
    }
    data_dir = write_shop(
        tmp_path / "data",
        products=[(1, "Saw", 1, 1), (2, "Axe", 1, 1), (3, "Pot", 1, 1)],
        feed_pages=[
            (n, n, 0, f"2025-07-0{n} 00:00:00", body) for n, body in bodies.items()
        ],
    )
    target = tmp_path / "target"
    for _ in range(2):
        details_df = product_enrichment(spark, data_dir, str(target))
        assert sorted_rows(details_df) == [(1, 0, Decimal("4.50"), 0), (2, 2, 0, 0)]
    assert sorted_rows(read_warehouse_table(spark, target, "failed_fetches")) == [
        (3, 0, 1, "invalid stock,weight for product 2"),
        (4, 0, 1, "record without an id"),
        (5, 30, None, "no readable page"),
        (6, 0, None, "no readable page"),
    ]


def test_quarantine_stores_rejected_lines_and_is_overwritten_on_rerun(
    spark, broken_export, tmp_path
):
    target = tmp_path / "target"
    older_exports_dir = write_shop(
        tmp_path / "older", export_lines=build_sample_exports()
    )
    csv_load_with_quarantine(spark, older_exports_dir, str(target))
    csv_load_with_quarantine(spark, broken_export, str(target))
    rejected_df = read_warehouse_table(spark, target, "quarantine").where(
        "table_name = 'categories'"
    )
    assert sorted_rows(
        rejected_df.select("file_id", "line_no", "line_text", "reason")
    ) == [
        (8, 2, "3,TÖOLS,Twin", "repeated_unique"),
        (8, 3, "1,fresh,Same id", "repeated_key"),
        (8, 5, "id,slug,name", "bad_value"),
    ]
    assert sorted_rows(read_warehouse_table(spark, target, "categories")) == [
        (1, "tools", "Tools", 5),
        (2, "garden", 'Garden, "outdoor"', 5),
        (4, "Fresh", "Kept", 5),
    ]
