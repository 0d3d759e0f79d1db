"""Compare sketch estimates with exact results on data large enough to show approximation error."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import generate_shop, query, rows
from tillworks.plans.analytics import estimates

PURCHASES_SQL = """
    shop_order_items
    JOIN shop_orders ON shop_orders.id = order_id
    JOIN shop_products ON shop_products.id = product_id
"""
PERIOD_SQL = "coalesce(strftime(date_trunc('month', order_date), '%Y-%m'), 'ALL')"


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return generate_shop(
        tmp_path_factory.mktemp("data"),
        categories="SELECT n, 's' || n, 'c' FROM range(5) AS t(n)",
        products="SELECT n, 'p', 1, n % 6 FROM range(60000) AS t(n)",
        orders="""
            SELECT n, hash(n) % 150000, DATE '2024-01-01' + (n % 70)::INT,
                (hash(n, 1) % 9000)::INT - 50
            FROM range(200000) AS t(n)
        """,
        order_items="""
            SELECT n, hash(n) % 210000, floor(70000 ** (hash('p' || n) / 2 ** 64))::BIGINT, 1, 1
            FROM range(400000) AS t(n)
        """,
    )


@pytest.fixture(autouse=True)
def many_tasks(set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_distinct_buyers_are_within_five_percent(spark, data):
    exact = query(
        data,
        f"""
        SELECT category_id, {PERIOD_SQL}, count(*), count(DISTINCT user_id)
        FROM {PURCHASES_SQL} GROUP BY category_id, ROLLUP (date_trunc('month', order_date))
        """,
    )
    estimated = sorted(rows(estimates.approx_distinct_buyers(spark, data)))
    assert estimated == [
        (*row[:3], pytest.approx(row[3], rel=0.05)) for row in sorted(exact)
    ]


def test_overlap_error_is_within_five_percent_of_union_size(spark, data):
    statement = f"SELECT category_id, list(user_id) FROM {PURCHASES_SQL} GROUP BY 1"
    buyers = {
        category_id: set(user_ids) for category_id, user_ids in query(data, statement)
    }
    estimated = sorted(rows(estimates.approx_category_buyer_overlap(spark, data)))
    assert [row[:2] for row in estimated] == list(combinations(range(5), 2))
    for a, b, union_size, intersection_size in estimated:
        tolerance = 0.05 * len(buyers[a] | buyers[b])
        assert union_size == pytest.approx(len(buyers[a] | buyers[b]), abs=tolerance)
        assert intersection_size == pytest.approx(
            len(buyers[a] & buyers[b]), abs=tolerance
        )


def test_percentiles_are_observed_totals_within_rank_tolerance(spark, data):
    statement = f"""
        SELECT {PERIOD_SQL}, list(total_amount ORDER BY total_amount)
        FROM shop_orders GROUP BY ROLLUP (date_trunc('month', order_date))
    """
    totals = dict(query(data, statement))
    estimated = rows(estimates.approx_ticket_percentiles(spark, data))
    assert {row[:2] for row in estimated} == {
        (period, len(totals[period])) for period in totals
    }
    for period, count, *percentiles in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            lower_rank = bisect_left(totals[period], value)
            upper_rank = bisect_right(totals[period], value)
            assert lower_rank < upper_rank
            assert lower_rank / count - 0.002 <= quantile <= upper_rank / count + 0.002


def test_frequent_products_have_full_recall_and_bounded_count_error(spark, data):
    exact = dict(
        query(data, "SELECT product_id, count(*) FROM shop_order_items GROUP BY 1")
    )
    total = sum(exact.values())
    estimated = rows(estimates.approx_frequent_products(spark, data))
    assert {row[0] for row in estimated} >= {
        key for key, count in exact.items() if count > total / 500
    }
    for product_id, estimate, total_lines in estimated:
        assert exact[product_id] >= total / 1000 >= abs(estimate - exact[product_id])
        assert total_lines == total
