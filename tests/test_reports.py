"""Test the business reports on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.support import rows, write_shop
from tillworks.functions.labels import StockPolicy
from tillworks.functions.money import rounded_mean
from tillworks.operators.frames import small_frame
from tillworks.plans.reports import business
from tillworks.plans.reports.pack import business_report_pack
from tillworks.sources.shop import Shop
from tillworks.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write data with duplicate user names, a one-cent mismatch and values on both sides of each threshold."""
    # All users are fictional.
    names = ["Alex", "Alex", "Noé", "Sam", "Kim"]
    return write_shop(
        tmp_path_factory.mktemp("shop"),
        categories=[(1, "tools", "Tools"), (2, "garden", "Garden")],
        users=[
            (n, names[n - 1], f"u{n}@example.com", "QM", "2023-01-01")
            for n in range(1, 6)
        ],
        products=[
            (1, "Saw", 10, 1),
            (2, "Drill", 20, 1),
            (3, "Hose", 20, 2),
            (4, "Rake", 5, 2),
            (5, "Pot", 2.5, 2),
            (6, "Seed", 1, 2),
            (7, "Axe", 30, 1),
            (8, "Twine", 4, 2),
        ],
        product_details=[
            (1, 9, 4.5, 1),
            (2, 10, 4.49, 1),
            (3, 30, 4, 1),
            (4, 0, 3, 1),
            (5, 29, 2.99, 1),
            (7, 1, 5, 1),
            (8, 29, 4, 1),
        ],
        orders=[
            (1, 1, "2023-12-31", 40),
            (2, 1, "2024-01-01", 40),
            (3, 2, "2024-12-31", 27.51),
            (4, 3, "2025-01-01", 3),
            (5, 5, "2024-06-15", 7),
            (6, 3, "2025-02-01", 101),
        ],
        order_items=[
            (1, 1, 1, 2, 10),
            (2, 1, 2, 1, 20),
            (3, 2, 1, 1, 10),
            (4, 2, 1, 3, 10),
            (5, 3, 3, 1, 20),
            (6, 3, 4, 1, 5),
            (7, 3, 5, 1, 2.5),
            (8, 4, 6, 3, 1),
            (9, 6, 8, 25, 4),
            (10, 6, 6, 1, 1),
        ],
    )


def format_rows(df):
    return ["|".join(map(str, row)) for row in df.collect()]


EXPECTED = {
    business.sales_volume: ["6|218.51"],
    business.first_order_dates: [
        "Alex|2023-12-31",
        "Kim|2024-06-15",
        "Alex|2024-12-31",
        "Noé|2025-01-01",
    ],
    business.average_ticket: ["24.84"],
    business.best_sellers: [
        "8|Twine|25",
        "1|Saw|6",
        "6|Seed|4",
        "2|Drill|1",
        "3|Hose|1",
    ],
    business.inactive_users: ["Sam|u4@example.com"],
    business.sales_by_rating_band: [
        "4.0 - 4.4 (Muy Bueno)|3|27|140.00",
        "4.5 - 5.0 (Excelente)|1|6|60.00",
        "3.0 - 3.9 (Bueno)|1|1|5.00",
        "< 3.0 (Regular)|1|1|2.50",
    ],
    business.top_spenders: ["Alex|160.00|4.50", "Noé|101.00|4.00", "Alex|82.53|3.33"],
    business.top_spenders_per_order: [
        "Noé|104.00|4.00",
        "Alex|80.00|4.50",
        "Alex|27.51|3.33",
    ],
    business.stockout_risk: [
        "1|Saw|Tools|4.50|9|6|CRITICO",
        "2|Drill|Tools|4.49|10|1|BAJO",
        "8|Twine|Garden|4.00|29|25|BAJO",
    ],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows_in_order(spark, shop, report):
    assert format_rows(report(spark, shop)) == EXPECTED[report]


def test_price_ties_at_limit_are_broken_by_id(spark, shop):
    assert [
        row.id for row in business.top_priced_products(spark, shop, top=2).collect()
    ] == [7, 2]


def test_reconciliation_counts_distinct_products_and_flags_one_cent_mismatch(
    spark, shop
):
    assert sorted(format_rows(business.reconcile_orders(spark, shop))) == [
        "1|2|40.00|40.00|COINCIDE",
        "2|1|40.00|40.00|COINCIDE",
        "3|3|27.51|27.50|NO COINCIDE",
        "4|1|3.00|3.00|COINCIDE",
        "6|2|101.00|101.00|COINCIDE",
    ]


def test_year_and_stock_policy_are_configurable(spark, shop):
    assert business.average_ticket(
        spark, shop, 2025
    ).first().ticket_promedio_2025 == Decimal(52)
    assert rows(business.average_ticket(spark, shop, 1999)) == [(None,)]
    at_risk_df = business.stockout_risk(
        spark, shop, StockPolicy(Decimal(3), low=10, critical=1)
    )
    assert rows(at_risk_df.select("id", "alerta_stock")) == [
        (4, "CRITICO"),
        (1, "BAJO"),
    ]


def test_report_accepts_dataframe_inputs(spark, shop):
    large_orders_df = Shop(spark, shop).table("orders").where("total_amount > 30")
    assert format_rows(business.sales_volume(spark, {"orders": large_orders_df})) == [
        "3|181.00"
    ]


def test_means_are_rounded_once_half_away_from_zero(spark):
    cases = [
        ("100", 20001, "0.00"),
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("-1", 3, "-0.33"),
    ]
    df = small_frame(
        spark,
        [(Decimal(total), n) for total, n, _ in cases],
        "total decimal(38,2), n bigint",
    )
    means_df = df.select(rounded_mean(col("total"), col("n")))
    assert format_rows(means_df) == [mean for _, _, mean in cases]


def test_report_pack_publishes_all_reports_and_overwrites_on_rerun(
    spark, shop, tmp_path
):
    target = str(tmp_path / "pack")
    first_order_dates = [
        date(2023, 12, 31),
        date(2024, 6, 15),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    summary = {
        name: metrics
        for name, *metrics in rows(business_report_pack(spark, shop, target))
    }
    assert summary == {
        "sales_volume": [1, Decimal("218.51")],
        "top_priced_products": [8, Decimal("92.50")],
        "first_order_dates": [
            4,
            sum((day - date(1970, 1, 1)).days for day in first_order_dates),
        ],
        "average_ticket": [1, Decimal("24.84")],
        "best_sellers": [5, 37],
        "inactive_users": [1, len("u4@example.com")],
        "reconcile_orders": [5, Decimal("211.50")],
        "sales_by_rating_band": [4, Decimal("207.50")],
        "top_spenders": [3, Decimal("343.53")],
        "stockout_risk": [3, 32],
    }
    assert (
        format_rows(Warehouse(spark, target).read("best_sellers"))
        == EXPECTED[business.best_sellers]
    )

    rerun_df = business_report_pack(spark, write_shop(tmp_path / "empty"), target)
    assert rows(
        rerun_df.agg(count("*"), F.sum("row_count"), F.sum("control_total"))
    ) == [(10, 2, 0)]
    assert Warehouse(spark, target).read("best_sellers").isEmpty()


@pytest.mark.parametrize(
    ("report", "wanted"),
    [
        (business.average_ticket, "GreaterThanOrEqual(order_date,2024-01-01)"),
        (business.stockout_risk, "LessThan(stock,30)"),
        (business.top_priced_products, "TakeOrderedAndProject"),
        (business.best_sellers, "ReadSchema: struct<product_id:bigint,quantity:int>"),
        (business.top_spenders, "TakeOrderedAndProject"),
        (business.inactive_users, "LeftAnti"),
    ],
)
def test_plan_pushes_filters_down_and_avoids_full_sorts(
    spark, shop, capsys, report, wanted
):
    report(spark, shop).explain("formatted")
    assert wanted in capsys.readouterr().out
