"""Evaluate the models on holdout data and check for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.made_up import generate_repeat_buyer_shop, generate_edge_case_shop
from tests.support import query, rows, sample_data, sorted_rows, write_shop
from tillworks.plans.learning.anomalies import unusual_orders
from tillworks.plans.learning.buyers import customer_segments, repeat_purchase_scores
from tillworks.plans.learning.categories import product_category_prediction
from tillworks.plans.learning.demand import demand_forecast
from tillworks.plans.learning.recommendations import product_recommendations
from tillworks.storage.warehouse import Warehouse

SALES_SQL = """(
    SELECT *, (SELECT max(order_date) FROM shop_orders) - order_date AS age
    FROM shop_order_items
    JOIN shop_orders ON shop_orders.id = order_id
    JOIN shop_products ON shop_products.id = product_id
    WHERE quantity > 0
)"""


@pytest.fixture(scope="module", params=["made up", "sample"])
def sample(request, tmp_path_factory):
    if request.param == "sample":
        return sample_data("sf0.01")
    return write_shop(tmp_path_factory.mktemp("habits"), **generate_repeat_buyer_shop())


def read_quality_table(spark, target, job_name):
    return Warehouse(spark, str(target)).read(f"{job_name}_quality").collect()


def test_forecast_beats_naive_baseline(spark, sample, tmp_path):
    statement = f"""
        SELECT product_id, sum(if(age < 28, quantity, 0)), sum(if(age // 28 = 1, quantity, 0))
        FROM {SALES_SQL} GROUP BY 1 HAVING max(age) >= 28 ORDER BY 1
    """
    expected = np.array(query(sample, statement))
    forecast_pdf = (
        demand_forecast(spark, sample, str(tmp_path)).orderBy("product_id").toPandas()
    )
    assert (
        forecast_pdf[["product_id", "actual_units"]].to_numpy().tolist()
        == expected[:, :2].tolist()
    )
    error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    baseline_error = np.abs(expected[:, 1] - expected[:, 2]).sum()
    assert forecast_pdf.forecast_units.min() >= 0 and error < 0.9 * baseline_error
    assert forecast_pdf.at_risk.isna().equals(forecast_pdf.stock.isna())
    [reported_metrics] = read_quality_table(spark, tmp_path, "demand_forecast")
    assert tuple(reported_metrics) == pytest.approx(
        (len(forecast_pdf), error, baseline_error)
    )


def test_repeat_buyers_score_higher_than_churned_buyers(spark, sample, tmp_path):
    scores_df = repeat_purchase_scores(spark, sample, str(tmp_path))
    statement = """
        SELECT user_id, count(*) FILTER (age >= 90) AS earlier, bool_or(age < 90)
        FROM (SELECT *, max(order_date) OVER () - order_date AS age FROM shop_orders)
        WHERE user_id IN (SELECT id FROM shop_users) GROUP BY 1 HAVING earlier > 0 ORDER BY 1
    """
    assert sorted_rows(scores_df.drop("probability")) == query(sample, statement)
    scores_pdf = scores_df.toPandas()
    repeat_scores = scores_pdf.probability[scores_pdf.reordered].to_numpy()
    churned_scores = scores_pdf.probability[~scores_pdf.reordered].to_numpy()
    auc = (np.sign(repeat_scores[:, None] - churned_scores).mean() + 1) / 2
    assert scores_pdf.probability.between(0, 1).all() and auc >= 0.75
    assert read_quality_table(spark, tmp_path, "repeat_purchase_scores")[
        0
    ].auc == pytest.approx(auc)


def test_segments_have_low_within_cluster_variance(spark, sample):
    segments_pdf = customer_segments(spark, sample).toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "order_count", "spend"]].to_numpy(float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), segments_pdf.segment].sum()
        <= 0.4 * (features**2).sum()
    )


def test_identical_buyers_share_segment_in_small_dataset(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        users=[
            (user, "", f"u{user}@example.com", "QM", "2023-01-01") for user in range(3)
        ],
        orders=[
            (user, user, "2024-01-01", total) for user, total in enumerate([-5, 0, 80])
        ],
    )
    first, second, third = (
        row[-1] for row in sorted_rows(customer_segments(spark, data_dir))
    )
    assert first == second != third


def test_recommendations_match_exact_top_k_and_beat_popularity_baseline(
    spark, sample, tmp_path
):
    statement = f"""
        SELECT DISTINCT user_id, product_id, category_id, age < 90 FROM {SALES_SQL}
        WHERE user_id IN (SELECT id FROM shop_users)
    """
    train_purchases = defaultdict(set)
    holdout_pairs = set()
    category_by_product = {}
    for user, product, category_id, is_holdout in query(sample, statement):
        category_by_product[product] = category_id
        if is_holdout:
            holdout_pairs.add((user, product))
        else:
            train_purchases[user].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    recommendations = defaultdict(list)
    for row in (
        product_recommendations(spark, sample, str(tmp_path)).orderBy("place").collect()
    ):
        recommendations[row.user_id].append(row)

    personalized_pairs, baseline_pairs = set(), set()
    assert recommendations.keys() == train_purchases.keys()
    for user, products in train_purchases.items():
        user_counts = Counter(category_by_product[product] for product in products)
        affinity = {
            key: (user_counts[key] / count + len(user_counts) / buyer_counts.total())
            / (len(products) + len(user_counts))
            for key, count in category_counts.items()
        }
        scores = {
            item: buyer_counts[item] * affinity[category_by_product[item]]
            for item in buyer_counts.keys() - products
        }
        top_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [row.score for row in recommendations[user]] == top_scores
        assert [scores[row.product_id] for row in recommendations[user]] == top_scores
        assert all(
            row.bought_later == ((user, row.product_id) in holdout_pairs)
            for row in recommendations[user]
        )
        personalized_pairs |= {(user, row.product_id) for row in recommendations[user]}
        baseline_pairs |= {
            (user, item)
            for item in sorted(scores, key=lambda item: (-buyer_counts[item], item))[
                :10
            ]
        }

    expected_metrics = {
        method: [len(pairs & holdout_pairs), len({product for _, product in pairs})]
        for method, pairs in (
            ("personal", personalized_pairs),
            ("most_popular", baseline_pairs),
        )
    }
    reported_metrics = read_quality_table(spark, tmp_path, "product_recommendations")
    assert {method: values for method, *values in reported_metrics} == expected_metrics
    assert expected_metrics["personal"][0] > expected_metrics["most_popular"][0]
    assert expected_metrics["personal"][1] >= 2 * expected_metrics["most_popular"][1]


def test_recommends_all_candidates_when_fewer_than_k(spark, tmp_path):
    purchases = {1: [1, 2, 3], 2: [1], 3: [4]}
    data_dir = write_shop(
        tmp_path,
        users=[
            (user, "", f"u{user}@example.com", "QM", "2023-01-01") for user in purchases
        ],
        products=[(product, "", 1, product % 2) for product in range(1, 6)],
        orders=[
            (1, 1, "2024-01-01", 1),
            (2, 2, "2024-01-01", 1),
            (3, 3, "2025-01-01", 1),
        ],
        order_items=[
            (10 * user + p, user, p, 1, 1)
            for user in purchases
            for p in purchases[user]
        ],
    )
    result_df = product_recommendations(spark, data_dir).select(
        "user_id", "place", "product_id"
    )
    assert sorted_rows(result_df) == [(2, 1, 3), (2, 2, 2)]


def test_category_prediction_meets_accuracy_threshold(spark, sample, tmp_path):
    predictions = rows(product_category_prediction(spark, sample, str(tmp_path)))
    labeled = [
        (label, predicted) for _, label, predicted in predictions if label is not None
    ]
    accuracy = sum(label == predicted for label, predicted in labeled) / len(labeled)
    assert accuracy >= 0.75
    assert {predicted for *_, predicted in predictions} <= {
        label for label, _ in labeled
    }
    [reported_metrics] = read_quality_table(
        spark, tmp_path, "product_category_prediction"
    )
    assert reported_metrics.accuracy == pytest.approx(accuracy)


def test_category_prediction_is_leave_one_out(spark, tmp_path):
    products = [
        (1, "Saw", 5, 1),
        (2, "SAW", 5, 1),
        (3, "saw, rare", 5, 2),
        (4, "", 0, 9),
    ]
    categories = [(1, "tools", "Tools"), (2, "toys", "Toys")]
    multi_example_dir = write_shop(
        tmp_path / "several", products=products, categories=categories
    )
    single_example_dir = write_shop(
        tmp_path / "alone", products=products[2:], categories=categories
    )
    assert sorted_rows(product_category_prediction(spark, multi_example_dir))[2:] == [
        (3, 2, 1),
        (4, None, 1),
    ]
    assert sorted_rows(product_category_prediction(spark, single_example_dir)) == [
        (3, 2, None),
        (4, None, 2),
    ]


@pytest.mark.parametrize(
    ("job", "days", "columns"),
    [
        (demand_forecast, 28, ["product_id", "forecast_units"]),
        (repeat_purchase_scores, 90, ["user_id", "probability"]),
        (product_recommendations, 90, ["user_id", "place", "product_id", "score"]),
    ],
    ids=["forecast", "scores", "suggestions"],
)
def test_holdout_orders_do_not_leak_into_predictions(
    spark, tmp_path, job, days, columns
):
    tables = generate_edge_case_shop()
    latest_date = max(day for _, _, day, _ in tables["orders"])
    train_orders = [
        order for order in tables["orders"] if order[2] <= latest_date - timedelta(days)
    ]
    modified_tables = tables | {"orders": [*train_orders, (999, 1, latest_date, 1)]}
    original_predictions, modified_predictions = (
        sorted_rows(job(spark, write_shop(tmp_path / name, **shop)).select(columns))
        for name, shop in (("one", tables), ("other", modified_tables))
    )
    assert np.array(original_predictions) == pytest.approx(
        np.array(modified_predictions), rel=1e-6
    )


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(10)
    line_items = {
        n: (n % 4, rng.randint(1, 3), Decimal(rng.randint(18, 22))) for n in range(300)
    }
    line_items |= {n: (4, rng.randint(40, 60), Decimal(1)) for n in range(300, 330)}
    line_items |= {
        1: (1, 2, Decimal(2)),
        2: (2, 50, Decimal(20)),
        3: (3, 1, Decimal(2000)),
    }
    totals = {n: quantity * price for n, (_, quantity, price) in line_items.items()} | {
        3: 20
    }
    data_dir = write_shop(
        tmp_path,
        products=[(product, "", 1 if product == 4 else 20, 1) for product in range(5)],
        orders=[(n, n % 10, "2024-01-01", total) for n, total in totals.items()],
        order_items=[(n, n, *item) for n, item in line_items.items()],
    )
    flagged_df = unusual_orders(spark, data_dir).select("order_id", "reasons")
    assert sorted_rows(flagged_df) == [(1, "price"), (2, "quantity,total")]
