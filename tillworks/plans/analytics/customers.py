"""Customer analytics: signup conversion, cohort retention and RFM scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    months_between,
    percentile,
    trunc,
    when,
)

from tillworks.functions.dates import order_month, with_order_age
from tillworks.functions.money import money_sum
from tillworks.operators.quantiles import with_quantile_scores
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize


def buyer_profiles(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each known buyer's recency (as of the shop's latest order), order count and spend."""
    return (
        with_order_age(orders)
        .groupBy("user_id")
        .agg(
            F.min("age").alias("recency_days"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("spend"),
        )
        .join(users.select("user_id"), "user_id")
    )


def signup_conversion(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Return conversion counts and the median days to first order for each signup month."""
    shop = Shop(spark, source)
    first_orders = shop.orders.groupBy("user_id").agg(
        F.min("order_date").alias("first_order")
    )
    days_to_order = datediff("first_order", "created_at")
    delay, user_count = col("delay"), col("users")
    # Compute the exact median from a histogram of delays, whose size is bounded by the date range.
    return (
        shop.users.join(first_orders, "user_id", "left")
        .groupBy(
            trunc("created_at", "month").alias("signup_month"),
            when(days_to_order < 0, 0).otherwise(days_to_order).alias("delay"),
        )
        .agg(count("*").alias("users"))
        .groupBy("signup_month")
        .agg(
            F.sum(user_count).alias("signups"),
            F.sum(when(delay.isNotNull(), user_count).otherwise(0)).alias("buyers"),
            F.sum(when(delay.isNull(), user_count).otherwise(0)).alias("inactive"),
            F.sum(when(delay <= within_days, user_count).otherwise(0)).alias(
                f"buyers_within_{within_days}d"
            ),
            percentile(delay, 0.5, user_count).alias("median_delay"),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for each cohort of buyers, grouped by first order month.

    Both windows run over monthly aggregates, so the number of months bounds their partition size.
    """
    shop = Shop(spark, source)
    cohort_month = F.min("order_month").over(Window.partitionBy("user_id"))
    months_since = months_between("order_month", "cohort_month").cast("int")
    # Every member of a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        shop.orders.groupBy("user_id", order_month())
        .agg(F.sum("total_amount").alias("revenue"))
        .join(shop.users.select("user_id"), "user_id")
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"), money_sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
            "revenue",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's recency, frequency and spend quintiles, from 1 (worst) to 5 (best)."""
    shop = Shop(spark, source)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("spend"),
    }
    return with_quantile_scores(
        materialize(buyer_profiles(shop.users, shop.orders)), metrics, 5
    )
