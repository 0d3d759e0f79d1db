"""Data skew tests where one product, one order and one user each account for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import STATEMENTS, assert_matches_sql, generate_shop
from tillworks.jobs import all_jobs


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return generate_shop(
        tmp_path_factory.mktemp("data"),
        countries="SELECT 'QM', 'Quorm', 'North', 1",
        shipping_regions="SELECT 'QM', 'North', 'NEAR', 2",
        categories="SELECT n, 's' || n, 'c' FROM range(5) AS t(n)",
        users="SELECT n, 'u', 'e' || n, 'QM', '2023-01-01' FROM range(3000) AS t(n)",
        products="SELECT n, 'p p' || n, 1 + n % 90, n % 6 FROM range(3000) AS t(n)",
        product_details="SELECT n, n % 50, n % 6, 1 FROM range(3000) AS t(n)",
        orders="""
            SELECT n, if(n % 3 = 0, 7, hash(n) % 3100), DATE '2024-01-01' + (n % 200)::INT, n
            FROM range(20000) AS t(n)
        """,
        order_items="""
            SELECT n, if(n % 3 = 0, 7, hash(n) % 21000), if(n % 3 = 1, 7, hash('p' || n) % 3100),
                1 + n % 4, hash('c' || n) % 9000
            FROM range(60000) AS t(n)
        """,
        incoming_users="""
            SELECT n, '2025-07-01 00:00:00', if(n % 3 = 0, 5000, 0), md5(n::VARCHAR),
                if(n % 3 = 1, 'same', 'new' || n), 'QM', '2025-01-01'
            FROM range(9000) AS t(n)
        """,
        export_lines="""
            SELECT 1, n, 1, 'users',
                if(n = 1, 'id,name,email,country_code,created_at', n || ',u,e,QM,2024-01-01')
            FROM range(1, 30001) AS t(n)
        """,
    )


@pytest.fixture(autouse=True)
def small_partitions(like_a_cluster, set_conf):
    """Scale Spark's file split size and AQE partition thresholds down to the test tables."""
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "100k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


@pytest.mark.parametrize(
    ("name", "hot_joins"),
    [
        ("best_sellers", 0),
        ("reconcile_orders", 0),
        ("top_spenders", 1),
        ("stock_cover_days", 1),
        ("category_monthly_sales", 2),
        ("shipping_load_by_day", 2),
        ("check_foreign_keys", 3),
    ],
)
def test_hot_keys_are_preaggregated_or_use_skew_join(
    spark, data, capsys, name, hot_joins
):
    result_df = all_jobs()[name](spark, data)
    assert_matches_sql(result_df, STATEMENTS[name], data)
    result_df.explain()
    assert capsys.readouterr().out.count("skew=true") == hot_joins


@pytest.mark.parametrize(
    ("name", "hot_key"),
    [
        ("product_category_prediction", "clue"),
        ("product_recommendations", "chart"),
        ("user_intake", "_compared"),
        ("csv_scan_users", "file_id"),
    ],
)
def test_multi_step_jobs_use_skew_join_on_hot_key(
    spark, data, capsys, monkeypatch, name, hot_key
):
    original_write = DataFrameWriter.parquet

    def execute_and_explain(df):
        df.toArrow()
        df.explain()
        return df

    def explain_and_write(writer, path):
        execute_and_explain(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result_df = execute_and_explain(all_jobs()[name](spark, data))
    if name in STATEMENTS:
        assert_matches_sql(result_df, STATEMENTS[name], data)
    skew_joins = [
        line for line in capsys.readouterr().out.splitlines() if "skew=true" in line
    ]
    assert any(hot_key in line for line in skew_joins)
