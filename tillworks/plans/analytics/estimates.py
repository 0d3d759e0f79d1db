"""Sketch-based approximations of aggregates that need a large shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from tillworks.functions.dates import order_month
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize
from tillworks.storage.warehouse import Warehouse

# Sketches of 2 ** 14 entries have a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def approx_distinct_buyers(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category, by month and for all time (period ALL).

    Writes one HyperLogLog sketch per category and month to the ``buyer_sketches`` table. Longer
    periods are computed by merging the monthly sketches, without rescanning the orders.
    """
    sketches = (
        _join_purchases(Shop(spark, source))
        .groupBy("category_id", order_month())
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )
    warehouse = Warehouse(spark, target_dir)
    warehouse.replace({"buyer_sketches": sketches})
    return (
        warehouse.read("buyer_sketches")
        .withColumn("period", explode(array(_month_label(), lit("ALL"))))
        .groupBy("category_id", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def approx_category_buyer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Buyers are aggregated into one theta sketch per category before pairing. The number of sketches
    is bounded by the categories table, which does not grow with data volume.
    """
    shop = Shop(spark, source)
    sketches = materialize(
        _join_purchases(shop)
        .join(shop.categories, "category_id", "left_semi")
        .groupBy("category_id")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )
    following_window = Window.orderBy("category_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    category_pairs = sketches.withColumn(
        "higher", collect_list("category_id").over(following_window)
    ).select(
        col("category_id").alias("category_a"), explode("higher").alias("category_b")
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        category_pairs.join(sketches.toDF("category_a", "sketch_a"), "category_a")
        .join(sketches.toDF("category_b", "sketch_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_buyers"),
            least(intersection_size, union_size).alias("shared_buyers"),
        )
    )


def approx_ticket_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order totals per month and for all time."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = percentile_approx(
        "total_amount", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return (
        Shop(spark, source)
        .orders.select(order_month(), "total_amount")
        .rollup("order_month")
        .agg(count("*").alias("order_count"), percentiles.alias("percentiles"))
        .select(
            coalesce(_month_label(), lit("ALL")).alias("period"),
            "order_count",
            *(
                get("percentiles", index).alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_frequent_products(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find all products that appear on more than ``1 / one_in`` of order lines, in a single pass.

    Products below half that frequency are never reported. The frequent-items sketch is sized to
    keep the error under a quarter of the target frequency, so the cutoff is set at 75% of it.
    """
    sketch = call_function(
        "approx_top_k", "product_id", lit(2 * one_in), lit(16 * one_in)
    )
    return (
        Shop(spark, source)
        .lines.agg(sketch.alias("frequent"), count("*").alias("total_lines"))
        .select(
            inline("frequent").alias("product_id", "estimated_lines"), "total_lines"
        )
        .where(col("estimated_lines") >= 0.75 * col("total_lines") / one_in)
    )


def _join_purchases(shop: Shop) -> DataFrame:
    return shop.lines.join(shop.orders, "order_id").join(shop.products, "product_id")


def _month_label() -> Column:
    return date_format("order_month", "yyyy-MM")
