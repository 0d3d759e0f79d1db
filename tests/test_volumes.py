"""Tests for the shuffle and sort volumes of the heavier jobs."""

from __future__ import annotations

from functools import partial

import pytest

from tests.metrics import collect_operator_metrics
from tests.support import generate_shop
from tillworks.jobs import all_jobs

N_USERS = 1000
N_LINES = 20_000


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return generate_shop(
        tmp_path_factory.mktemp("data"),
        countries="SELECT 'QM', 'Quorm', 'North', 1",
        categories="SELECT n, 's' || n, 'c' FROM range(5) AS t(n)",
        users=f"SELECT n, 'u', 'e' || n, 'qm', '2023-01-01' FROM range({N_USERS}) AS t(n)",
        products="SELECT n, 'p' || n, 1, n % 5 FROM range(600) AS t(n)",
        orders=f"""
            SELECT n, n % {N_USERS}, DATE '2023-01-01' + (n // 4)::INT, 1 FROM range(4000) AS t(n)
        """,
        order_items=f"SELECT n, n % 4000, hash(n) % 600, 1, 1 FROM range({N_LINES}) AS t(n)",
    )


def get_shuffle_record_counts(job_name, *args, **kwargs):
    job = partial(all_jobs()[job_name], *args, **kwargs)
    return collect_operator_metrics(job, "Exchange", "shuffleRecordsWritten")


def test_recommendation_candidates_are_ranked_before_shuffle(spark, data):
    assert (
        max(get_shuffle_record_counts("product_recommendations", spark, data, top=100))
        <= N_LINES
    )


def test_sales_fact_build_shuffles_order_lines_twice(spark, data, like_a_cluster):
    assert (
        get_shuffle_record_counts("sales_fact_build", spark, data).count(N_LINES) == 2
    )


def test_column_profile_does_not_shuffle_numbers_as_strings(spark, tmp_path):
    lines_sql = f"SELECT n, 1, 1, 1, 1 FROM range({N_LINES}) AS t(n)"
    data = generate_shop(tmp_path, order_items=lines_sql)
    job = partial(all_jobs()["warehouse_column_profile"], spark, data)
    assert max(collect_operator_metrics(job, "Exchange", "dataSize")) < 40 * N_LINES


def test_export_change_set_repartitions_before_sorting(spark, tmp_path, capsys):
    lines_sql = """
        SELECT export_no, n, export_no, 'categories',
            if(n = 1, 'id,slug,name', n || ',s' || n || ',' || if(n = 9, export_no, 0))
        FROM range(1, 500) AS t(n), range(2) AS e(export_no)
    """
    changes = all_jobs()["export_change_set"](
        spark, generate_shop(tmp_path, export_lines=lines_sql)
    )
    assert changes.collect() == [(1, "categories", 9, "UPDATE", "name")]
    changes.explain()
    plan_after_parsing = capsys.readouterr().out.split("Generate")[0]
    assert "Exchange" in plan_after_parsing.rsplit("Sort [", 1)[1]
