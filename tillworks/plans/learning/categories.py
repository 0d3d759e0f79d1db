"""Product category prediction from name and price.

The model is naive Bayes, which needs only counts. Subtracting a product's own counts gives exactly
the model trained on all other products, so leave-one-out predictions require training only once.
Each feature joins to at most one count per category, and the number of categories does not grow
with data volume.
"""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    log,
    log1p,
    max_by,
    struct,
    try_divide,
    zeroifnull,
)

from tillworks.operators.frames import spread
from tillworks.plans.learning.publishing import publish_with_metrics
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Pseudo-count added to each feature, split across categories in proportion to their priors.
_SMOOTHING = 8.0


@releasing_scratch
def product_category_prediction(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Predict every product's category, to fill in missing categories and detect incorrect ones.

    Accuracy on labeled products is written to the ``product_category_prediction_quality`` table.
    """
    shop = Shop(spark, source)
    known_categories = shop.categories.select(
        col("category_id").alias("known_category_id")
    )
    products = materialize(
        _with_features(spread(shop.products, "product_id"))
        .join(known_categories, col("category_id") == col("known_category_id"), "left")
        .select("product_id", "known_category_id", "clues")
    )
    predictions = products.drop("clues").join(
        _predict_categories(products), "product_id", "left"
    )
    return publish_with_metrics(
        "product_category_prediction", predictions, _compute_accuracy, target_dir
    )


def _with_features(products: DataFrame) -> DataFrame:
    """Add the ``clues`` features: distinct lowercase name tokens and a log-scale price bucket."""
    tokenizer = RegexTokenizer(
        inputCol="product_name", outputCol="words", pattern=_WORD_PATTERN, gaps=False
    )
    price_bucket = floor(2 * log1p(greatest("price", lit(0))))
    price_feature = array(format_string("price %d", price_bucket))
    return tokenizer.transform(products).withColumn(
        "clues", array_union("words", price_feature)
    )


def _predict_categories(products: DataFrame) -> DataFrame:
    """Predict each product's most likely category from all other labeled products, if any."""
    features = products.select(
        "product_id", "known_category_id", explode("clues").alias("clue")
    )
    feature_counts = materialize(
        features.where(col("known_category_id").isNotNull())
        .groupBy("clue", col("known_category_id").alias("category_id"))
        .agg(count("*").alias("seen"))
    )
    labeled = products.where(col("known_category_id").isNotNull())
    category_sizes = materialize(
        labeled.groupBy("known_category_id").count().toDF("category_id", "size")
    )
    # With no matching features, fall back to the largest category. Keep the top two, since
    # excluding a product from its own category can change which is largest.
    top_categories = category_sizes.orderBy(desc("size"), desc("category_id")).limit(2)
    top_categories = top_categories.agg(
        collect_list(struct("category_id", "size"))
    ).scalar()
    fallback_candidates = products.withColumn("largest", top_categories).select(
        "product_id", "known_category_id", inline("largest")
    )
    own_count = col("category_id").eqNullSafe(col("known_category_id")).cast("int")
    is_labeled = col("known_category_id").isNotNull().cast("int")
    prior = (col("size") - own_count) / (
        category_sizes.agg(F.sum("size")).scalar() - is_labeled
    )
    feature_score = log1p((col("seen") - own_count) / (_SMOOTHING * col("prior")))
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(log(first("prior")) + zeroifnull(F.sum(feature_score)), 9)
    best_category = max_by("category_id", struct("score", "category_id"))
    return (
        features.join(
            materialize(feature_counts.join(category_sizes, "category_id")), "clue"
        )
        .unionByName(fallback_candidates, allowMissingColumns=True)
        .where(coalesce("seen", "size") > own_count)
        .withColumn("prior", prior)
        .groupBy("product_id", "category_id")
        .agg(score.alias("score"))
        .groupBy("product_id")
        .agg(best_category.alias("predicted_category_id"))
    )


def _compute_accuracy(predictions: DataFrame) -> DataFrame:
    correct_count = count_if(col("predicted_category_id") == col("known_category_id"))
    labeled_count = count("known_category_id")
    accuracy = try_divide(correct_count, labeled_count)
    return predictions.agg(labeled_count.alias("examples"), accuracy.alias("accuracy"))
