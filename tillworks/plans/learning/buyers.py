"""Buyer models: repeat purchase prediction and customer segmentation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from tillworks.functions.dates import with_order_age
from tillworks.operators.ordered import SumBefore, range_partition_rows
from tillworks.plans.analytics.customers import buyer_profiles
from tillworks.plans.learning.publishing import publish_with_metrics
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch


@releasing_scratch
def repeat_purchase_scores(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each buyer's probability of reordering in the last ``horizon_days`` days.

    A logistic regression is trained on the preceding period to avoid leaking the held-out labels.
    Evaluation metrics are written to the ``repeat_purchase_scores_quality`` table.
    """
    shop = Shop(spark, source)
    snapshots = materialize(
        with_order_age(shop.orders)
        .groupBy("user_id")
        .agg(
            _buyer_features_as_of(horizon_days, horizon_days).alias("held_out"),
            _buyer_features_as_of(2 * horizon_days, horizon_days).alias("training"),
        )
        .join(shop.users.select("user_id"), "user_id")
    )

    def select_snapshot(snapshot: str) -> DataFrame:
        return snapshots.select("user_id", f"{snapshot}.*").where(
            col("orders_before") > 0
        )

    scores = _predict_reorders(
        select_snapshot("training"), select_snapshot("held_out")
    ).select("user_id", "orders_before", "reordered", "probability")
    return publish_with_metrics(
        "repeat_purchase_scores", scores, _compute_roc_auc, target_dir
    )


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend (RFM) with k-means.

    Features are log-transformed and standardized so that neither the scale of spend nor a few very
    large customers dominate the distances.
    """
    shop = Shop(spark, source)
    profiles = materialize(buyer_profiles(shop.users, shop.orders))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    feature_columns = ("recency_days", "order_count", "spend")
    log_features = array([log1p(greatest(name, lit(0))) for name in feature_columns])
    unscaled = profiles.withColumn("logarithms", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled = scaler.fit(unscaled).transform(unscaled)
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.005, solver="row").fit(
        scaled
    )
    return model.transform(scaled).select(
        *profiles.columns, col("prediction").alias("segment")
    )


def _buyer_features_as_of(days_ago: int, horizon_days: int) -> Column:
    """Build a buyer's features as of ``days_ago`` and the reorder label for the next horizon."""
    age = when(col("age") >= days_ago, col("age") - days_ago)
    features = [
        count(age),
        count_if(age < 90),
        count_if(age < 365),
        F.min(age),
        F.max(age),
    ]
    return struct(
        count(age).alias("orders_before"),
        bool_or(col("age").between(days_ago - horizon_days, days_ago - 1)).alias(
            "reordered"
        ),
        array([log1p(feature) for feature in features]).alias("habits"),
    )


def _predict_reorders(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``probability``, using the smoothed base rate unless ``train_df`` has both classes."""
    example_count, positive_count = train_df.agg(
        count("*"), count_if("reordered")
    ).first()
    if positive_count in (0, example_count):
        return test_df.withColumn(
            "probability", lit((positive_count + 1) / (example_count + 2))
        )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        train_df.select(
            array_to_vector(col("habits")).alias("features"),
            col("reordered").cast("double").alias("label"),
        )
    )
    # Round so that the scores do not depend on task completion order.
    weights = model.coefficients.toArray().round(5).tolist()
    intercept = round(model.intercept, 5)
    log_odds = sum(
        get("habits", index) * weight for index, weight in enumerate(weights)
    )
    return test_df.withColumn("probability", 1 / (1 + exp(-log_odds - intercept)))


def _compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a returning buyer scores higher than a lapsed one."""
    counts_per_score = scores.groupBy("probability").agg(
        count_if("reordered").alias("returned"),
        count_if(~col("reordered")).alias("lapsed"),
    )
    ranked = range_partition_rows(counts_per_score, ["probability"]).with_columns(
        lapsed_below=SumBefore(col("lapsed"))
    )
    u_statistic = F.sum(col("returned") * (col("lapsed_below") + col("lapsed") / 2))
    return ranked.rows.agg(
        F.sum("returned").alias("returned"),
        F.sum("lapsed").alias("lapsed"),
        try_divide(
            u_statistic, F.sum("returned").cast("double") * F.sum("lapsed")
        ).alias("auc"),
    )
