"""Recommend products that a user has not purchased yet.

The model assumes that a user first picks a category by personal preference, then a product by its
popularity within that category. A user's preference is their own category distribution, smoothed
towards the global one according to how often they try new categories (Witten-Bell smoothing).

All users therefore rank products identically within a category, and likewise across all categories
they have not purchased from. A user's best recommendations lie near the top of a few shared
popularity rankings (``charts``) and can be found exactly without scoring every user-product pair.

Most users have so few purchases that they only need the top entries of each ranking (``heads``).
These are small enough to broadcast, so the candidates of these light users are generated, ranked
and pruned within one partition. Only the candidates of the few heavy users are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillworks.functions.dates import with_order_age
from tillworks.operators.frames import join_skewed_lookup, union_all
from tillworks.operators.ordered import SumBefore, range_partition_rows, top_per_group
from tillworks.plans.learning.publishing import publish_with_metrics
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch

_BUYER_PRODUCT = ["user_id", "product_id"]
# The ``chart`` value of the global ranking. Category rankings use the category id.
_OVERALL = "overall"
_RANKS_PER_BLOCK = 1024
_HEAD_RANKS = 256


@releasing_scratch
def product_recommendations(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    top: int = 10,
    held_out_days: int = 90,
) -> DataFrame:
    """Recommend ``top`` new products to each user and evaluate them on the holdout period.

    The ``product_recommendations_quality`` table compares the hits and catalog coverage of the
    recommendations against a most-popular baseline.
    """
    purchases = materialize(_split_purchases(Shop(spark, source), held_out_days))
    train_purchases = purchases.where("bought_before")
    charts = materialize(_rank_by_popularity(train_purchases))
    interests = materialize(_compute_affinities(train_purchases, charts))
    heads = materialize(charts.where(col("rank") < _HEAD_RANKS).repartition("chart"))
    is_overall = col("chart") == _OVERALL
    is_heavy = col("all_owned") + top > _HEAD_RANKS
    light_interests = interests.where(~is_heavy).repartition("user_id")
    heavy_interests = interests.where(is_heavy)
    heavy_users = materialize(heavy_interests.where(is_overall).select("user_id"))
    heavy_purchases = purchases.join(heavy_users, "user_id", "left_semi")
    head_purchases = materialize(
        _collect_head_purchases(
            purchases.join(heavy_users, "user_id", "left_anti"), heads
        )
    )

    def select_recommendations(
        light_candidates: DataFrame, heavy_candidates: DataFrame
    ) -> DataFrame:
        flagged = _marked(light_candidates, head_purchases), heavy_candidates.join(
            heavy_purchases, _BUYER_PRODUCT, "left"
        )
        return union_all(
            _select_top_recommendations(candidates, top) for candidates in flagged
        )

    def compare_with_baseline(recommendations: DataFrame) -> DataFrame:
        baseline = select_recommendations(
            _score_head_candidates(light_interests.where(is_overall), heads, top),
            _score_ranked_candidates(heavy_interests.where(is_overall), charts, top),
        )
        return _count_hits(recommendations, "personal").union(
            _count_hits(baseline, "most_popular")
        )

    recommendations = select_recommendations(
        _generate_candidates(light_interests, heads, top, _score_head_candidates),
        _generate_candidates(heavy_interests, charts, top, _score_ranked_candidates),
    )
    return publish_with_metrics(
        "product_recommendations", recommendations, compare_with_baseline, target_dir
    )


def _split_purchases(shop: Shop, held_out_days: int) -> DataFrame:
    """Return user-product pairs, flagged for purchases before and during the holdout period."""
    is_holdout = col("age") < held_out_days
    orders = with_order_age(shop.orders).join(shop.users, "user_id", "left_semi")
    return (
        shop.lines.where(col("quantity") > 0)
        .join(orders, "order_id")
        .groupBy(_BUYER_PRODUCT)
        .agg(
            bool_or(~is_holdout).alias("bought_before"),
            bool_or(is_holdout).alias("bought_later"),
        )
        .join(
            shop.products.selectExpr("product_id", "string(category_id) AS chart"),
            "product_id",
        )
    )


def _rank_by_popularity(train_purchases: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count and zero-based ``rank``, by category and overall."""
    popularity = materialize(
        train_purchases.groupBy("chart", "product_id").agg(count("*").alias("buyers"))
    )
    entries = popularity.union(popularity.withColumn("chart", lit(_OVERALL)))
    ordered = range_partition_rows(
        entries.withColumn("rarity", -col("buyers")),
        ["rarity", "product_id"],
        group_by=["chart"],
    )
    return ordered.with_columns(rank=SumBefore(lit(1))).rows.drop("rarity")


def _compute_affinities(train_purchases: DataFrame, charts: DataFrame) -> DataFrame:
    """Compute each user's ``owned`` count and affinity for every ranking they purchased from.

    A product's score for a user is its buyer count times the affinity (``appeal``) for its ranking.
    """
    category_counts = materialize(
        train_purchases.groupBy("user_id", "chart").agg(count("*").alias("owned"))
    )
    user_totals = category_counts.groupBy("user_id").agg(
        F.sum("owned").alias("all_owned"), count("*").alias("categories")
    )
    chart_totals = charts.groupBy("chart").agg(F.sum("buyers").alias("chart_buyers"))
    normalizer = col("all_owned") + col("categories")
    unseen_affinity = (
        col("categories") / category_counts.agg(F.sum("owned")).scalar() / normalizer
    )
    seen_affinity = unseen_affinity + col("owned") / col("chart_buyers") / normalizer
    return (
        join_skewed_lookup(
            join_skewed_lookup(category_counts, chart_totals, "chart"),
            user_totals,
            "user_id",
        )
        .select("user_id", "chart", "owned", "all_owned", seen_affinity.alias("appeal"))
        .union(
            user_totals.select(
                "user_id", lit(_OVERALL), "all_owned", "all_owned", unseen_affinity
            )
        )
    )


def _generate_candidates(
    interests: DataFrame,
    charts: DataFrame,
    top: int,
    score_candidates: Callable[..., DataFrame],
) -> DataFrame:
    """Return the scored candidates for each user's ``top`` new products.

    The first ``owned + top`` entries of any one ranking contain enough unpurchased products, so
    the score of the last of them is a lower bound for the candidates from all rankings.
    """
    score_thresholds = (
        interests.withColumn("rank", col("owned") + top - 1)
        .join(charts, ["chart", "rank"])
        .groupBy("user_id")
        .agg(F.max(_score()).alias("floor"))
    )
    return (
        score_candidates(
            join_skewed_lookup(interests, score_thresholds, "user_id", "left"),
            charts,
            top,
        )
        .where(col("score") >= zeroifnull("floor"))
        .groupBy(_BUYER_PRODUCT)
        .agg(F.max("score").alias("score"))
    )


def _score_head_candidates(
    interests: DataFrame, heads: DataFrame, top: int
) -> DataFrame:
    """Score candidates for users who only need the ``heads``.

    Unlike ``_score_ranked_candidates``, this keeps each user's rows in the same partition.
    """
    ranks = sequence(lit(0), col("owned") + top - 1)
    ranked = interests.withColumn("rank", explode(ranks))
    return ranked.join(heads, ["chart", "rank"]).withColumn("score", _score())


def _score_ranked_candidates(
    interests: DataFrame, charts: DataFrame, top: int
) -> DataFrame:
    """Score enough of each ranking's leading products to include ``top`` unpurchased ones.

    Ranks are repartitioned in blocks, so a user who owns most of the catalog is spread across
    many tasks.
    """
    end = col("owned") + top
    block_starts = sequence(lit(0), end - 1, lit(_RANKS_PER_BLOCK))
    ranks = sequence("start", least(col("start") + _RANKS_PER_BLOCK, end) - 1)
    return (
        interests.withColumn("start", explode(block_starts))
        .repartition("user_id", "start")
        .withColumn("rank", explode(ranks))
        .join(charts, ["chart", "rank"])
        .withColumn("score", _score())
    )


def _score() -> Column:
    return col("appeal") * col("buyers")


def _collect_head_purchases(purchases: DataFrame, heads: DataFrame) -> DataFrame:
    """Collect each user's purchases of ``heads`` products into ``before`` and ``later`` arrays."""
    product_lists = (
        collect_list(when(col(f"bought_{period}"), col("product_id"))).alias(period)
        for period in ("before", "later")
    )
    # A task sees few purchases per user, so raw rows shuffle less data than partial aggregates.
    head_purchases = purchases.join(heads, "product_id", "left_semi").repartition(
        "user_id"
    )
    return head_purchases.groupBy("user_id").agg(*product_lists)


def _marked(candidates: DataFrame, head_purchases: DataFrame) -> DataFrame:
    purchase_flags = {
        f"bought_{period}": array_contains(period, col("product_id"))
        for period in ("before", "later")
    }
    return candidates.join(head_purchases, "user_id", "left").withColumns(
        purchase_flags
    )


def _select_top_recommendations(candidates: DataFrame, top: int) -> DataFrame:
    unpurchased = candidates.fillna(False).where(~col("bought_before"))
    top_ranked = top_per_group(
        unpurchased, "user_id", [desc("score"), col("product_id")], top
    )
    return top_ranked.select("user_id", "place", "product_id", "score", "bought_later")


def _count_hits(recommendations: DataFrame, method: str) -> DataFrame:
    return recommendations.agg(
        lit(method).alias("method"),
        count_if("bought_later").alias("hits"),
        count_distinct("product_id").alias("products"),
    )
