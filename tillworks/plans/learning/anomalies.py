"""Anomaly detection for orders that reconcile but contain outliers, such as a mistyped price."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.money import line_revenue
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize

# Number of pseudo-observations from the shop-wide prior added to each product or user.
_PRIOR_ROWS = 5
# Floor on the log-scale standard deviation, so differences of a few percent are never flagged.
_MIN_SPREAD = 0.1


def unusual_orders(
    spark: SparkSession, source: Source, threshold: float = 5.0
) -> DataFrame:
    """Return orders that pass reconciliation but have an anomalous price, quantity or total.

    A line's price relative to list price and its quantity are compared with the product's other
    lines, and an order's total with the user's other orders. Each score is an absolute z-score on
    a log scale, and ``reasons`` lists the scores at or above ``threshold``.
    """
    shop = Shop(spark, source)
    line_features = {
        "price": _log_magnitude("unit_price") - _log_magnitude("price"),
        "quantity": _log_magnitude("quantity"),
    }
    with_list_price = shop.lines.join(shop.products, "product_id", "left")
    scored_lines = _with_anomaly_scores(with_list_price, "product_id", line_features)
    line_aggregates = scored_lines.groupBy("order_id").agg(
        F.sum(line_revenue()).alias("line_total"),
        *(F.max(f"{name}_score").alias(f"{name}_score") for name in line_features),
    )
    scored_orders = _with_anomaly_scores(
        shop.orders, "user_id", {"total": _log_magnitude("total_amount")}
    )
    scores = {name: F.round(f"{name}_score", 2) for name in (*line_features, "total")}
    reasons = concat_ws(
        ",", *(when(scores[name] >= threshold, name) for name in scores)
    )
    return (
        scored_orders.join(line_aggregates, "order_id")
        .where(col("total_amount") == col("line_total"))
        .select(
            *shop.orders.columns,
            *(score.alias(f"{name}_score") for name, score in scores.items()),
            reasons.alias("reasons"),
        )
        .where(col("reasons") != "")
    )


def _log_magnitude(column: str) -> Column:
    """Compute ``log1p(abs(column))``, so a return is scored like the equivalent sale."""
    return log1p(F.abs(col(column).cast("double")))


def _with_anomaly_scores(
    df: DataFrame, key: str, features: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_score`` for each feature: its absolute leave-one-out z-score within ``key``.

    Excluding a row from its own baseline keeps an outlier from masking itself by inflating the
    variance. Statistics for small groups are shrunk towards the median per-key mean and variance.
    """
    sums = {f"{name}_sum": F.sum(value) for name, value in features.items()}
    sums |= {
        f"{name}_squares": F.sum(value * value) for name, value in features.items()
    }
    moments = materialize(
        df.groupBy(key).agg(
            F.count("*").alias("n"), *(sums[name].alias(name) for name in sums)
        )
    )
    scores = {
        f"{name}_score": _score(value, name, moments)
        for name, value in features.items()
    }
    return df.join(moments, key).withColumns(scores).select(*df.columns, *scores)


def _score(value: Column, name: str, moments: DataFrame) -> Column:
    count = col("n")
    total = col(f"{name}_sum")
    sum_squares = col(f"{name}_squares")
    key_variance = try_divide(sum_squares - total * total / count, count - 1)
    prior_mean, prior_variance = moments.agg(
        zeroifnull(percentile_approx(total / count, 0.5)),
        zeroifnull(percentile_approx(key_variance, 0.5)),
    ).first()
    effective_count = count - 1 + _PRIOR_ROWS
    mean = (total - value + _PRIOR_ROWS * prior_mean) / effective_count
    prior_second_moment = prior_variance + prior_mean**2
    variance = (
        sum_squares - value * value + _PRIOR_ROWS * prior_second_moment
    ) / effective_count - mean * mean
    return F.abs(value - mean) / sqrt(greatest(variance, lit(_MIN_SPREAD**2)))
