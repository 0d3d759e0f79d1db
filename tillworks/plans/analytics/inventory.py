"""Inventory analytics: ABC classes, return rates, stock cover, reordering and substitutes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillworks.functions.dates import with_order_age
from tillworks.functions.labels import DEFAULT_STOCK_POLICY, StockPolicy
from tillworks.functions.money import line_revenue, money_sum
from tillworks.operators.frames import join_skewed_lookup
from tillworks.operators.ordered import (
    FirstAfter,
    LastBefore,
    SumBefore,
    range_partition_rows,
)
from tillworks.plans.reports.business import sales_per_product
from tillworks.schema import MONEY_SUM
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize


def product_abc_classes(
    spark: SparkSession, source: Source, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of total
    revenue, in B if they account for less than ``b_percent``, and in C otherwise.
    """
    shop = Shop(spark, source)
    product_revenue = materialize(
        sales_per_product(shop.lines)
        .where(col("revenue") > 0)
        .join(shop.products, "product_id")
        .select("product_id", "revenue")
    )
    ranked = range_partition_rows(
        product_revenue.withColumn("falling_revenue", -col("revenue")),
        ["falling_revenue", "product_id"],
    ).with_columns(better=SumBefore(lit(1)), revenue_before=SumBefore(col("revenue")))
    total_revenue = product_revenue.agg(F.sum("revenue")).scalar()
    revenue_before = col("revenue_before").cast(MONEY_SUM)
    abc_class = (
        when(revenue_before * 100 < total_revenue * a_percent, "A")
        .when(revenue_before * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.rows.select(
        "product_id",
        "revenue",
        (col("better") + 1).alias("place"),
        revenue_before.alias("revenue_before"),
        abc_class.alias("abc_class"),
    )


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unit return rate of each product with returns, alongside its category's rate.

    The sales reports are net of returns, which hides products with high sales and high returns.
    """
    shop = Shop(spark, source)
    is_return = col("quantity") < 0
    product_totals = materialize(
        shop.lines.groupBy("product_id")
        .agg(
            F.sum(greatest("quantity", lit(0))).alias("units_sold"),
            (-F.sum(least("quantity", lit(0)))).alias("units_returned"),
            money_sum(when(is_return, -line_revenue())).alias("refunded"),
        )
        .join(shop.products.select("product_id", "category_id"), "product_id")
    )
    category_rates = product_totals.groupBy("category_id").agg(
        try_divide(F.sum("units_returned"), F.sum("units_sold")).alias(
            "category_return_rate"
        )
    )
    return join_skewed_lookup(
        product_totals.where(col("units_returned") > 0), category_rates, "category_id"
    ).select(
        *product_totals.columns,
        try_divide("units_returned", "units_sold").alias("return_rate"),
        "category_return_rate",
    )


def stock_cover_days(spark: SparkSession, source: Source, days: int = 90) -> DataFrame:
    """Compute each product's days of stock cover at its sales rate over the last ``days`` days."""
    shop = Shop(spark, source)
    sales = (
        shop.lines.join(with_order_age(shop.orders), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(when(col("age") < days, col("quantity"))).alias("units"),
            F.max(when(col("quantity") > 0, col("order_date"))).alias("last_sold"),
        )
    )
    on_hand = greatest("stock", lit(0)).cast("double")
    return (
        shop.details.join(shop.products, "product_id", "left_semi")
        .join(sales, "product_id", "left")
        .select(
            "product_id",
            "stock",
            zeroifnull("units").alias(f"units_{days}d"),
            when(col("units") > 0, days * on_hand / col("units")).alias("cover_days"),
            "last_sold",
        )
    )


def stock_reorder_plan(
    spark: SparkSession,
    source: Source,
    days: int = 90,
    delivery_days: int = 14,
    safety_factor: Fraction = Fraction("1.65"),
) -> DataFrame:
    """Compute the reorder quantity needed to cover lead-time demand plus safety stock.

    Demand is measured over the last ``days`` days, excluding returns. Safety stock is
    ``safety_factor`` standard deviations of lead-time demand. Products without details get a null
    ``order_units``.
    """
    shop = Shop(spark, source)
    units = col("units").cast("decimal(19,0)")
    demand = (
        shop.lines.where(col("quantity") > 0)
        .join(with_order_age(shop.orders).where(col("age") < days), "order_id")
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum(units * units).alias("squares"))
    )
    numerator, denominator = Fraction(str(safety_factor)).as_integer_ratio()
    scaled_variance = zeroifnull(days * col("squares") - units * units)
    requirements = shop.products.join(demand, "product_id", "left").select(
        "product_id",
        zeroifnull("units").alias("demand_units"),
        expr(
            f"({delivery_days} * zeroifnull(units) + {days - 1}) div {days} AS delivery_units"
        ),
        _ceil_sqrt_ratio(
            scaled_variance * (numerator**2 * delivery_days), days * denominator
        ).alias("safety_units"),
    )
    shortfall = col("delivery_units") + col("safety_units") - greatest("stock", lit(0))
    order_units = when(col("stock").isNotNull(), greatest(shortfall, lit(0)))
    with_stock = requirements.join(shop.details, "product_id", "left")
    return with_stock.select(
        *requirements.columns, "stock", order_units.alias("order_units")
    )


def stockout_substitutes(
    spark: SparkSession, source: Source, policy: StockPolicy = DEFAULT_STOCK_POLICY
) -> DataFrame:
    """Find the closest-priced, well-stocked substitute for each well-rated, low-stock product.

    Substitutes must be well rated and in the same category; ties are broken by lower price, then
    lower id. With each category sorted by price, the best match is the preceding or following
    candidate, so each product is compared with at most two others.
    """
    shop = Shop(spark, source)
    well_rated_products = materialize(
        shop.details.where(policy.well_rated())
        .join(shop.products, "product_id")
        .select(
            "category_id", "price", policy.low_on_stock().alias("scarce"), "product_id"
        )
    )
    candidates = (
        well_rated_products.where(~col("scarce"))
        .groupBy("category_id", "price", "scarce")
        .agg(F.min("product_id").alias("product_id"))
    )
    candidate = when(~col("scarce"), struct("product_id", "price"))
    with_neighbors = range_partition_rows(
        well_rated_products.where("scarce").unionByName(candidates),
        ["price", "product_id"],
        ["category_id"],
    ).with_columns(cheaper=LastBefore(candidate), dearer=FirstAfter(candidate))
    price = col("price")
    prev_candidate = col("cheaper")
    next_candidate = col("dearer")
    next_is_closer = next_candidate["price"] - price < price - prev_candidate["price"]
    substitute = when(next_is_closer, next_candidate).otherwise(
        coalesce(prev_candidate, next_candidate)
    )
    return with_neighbors.rows.where("scarce").select(
        "product_id",
        "price",
        substitute["product_id"].alias("substitute_id"),
        substitute["price"].alias("substitute_price"),
    )


def _ceil_sqrt_ratio(radicand: Column, divisor: int) -> Column:
    """Return ``ceil(sqrt(radicand) / divisor)``, correcting float error with integer arithmetic."""
    rounded = F.round(sqrt(radicand) / divisor).cast("bigint")
    root = (rounded * divisor).cast("decimal(19,0)")
    return rounded + (root * root < radicand).cast("bigint")
