"""The ten business reports, with the Spanish column names that their consumers expect.

Orders and order lines are pre-aggregated by join key to avoid skew, so a very popular product or
very active user reaches the join as a single row. The loader allows orphaned rows, so every inner
join also acts as a filter. Ties are broken by id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from tillworks.functions.labels import (
    DEFAULT_STOCK_POLICY,
    RATING_BANDS,
    RatingBands,
    StockPolicy,
    rating_band,
    reconciliation_status,
)
from tillworks.functions.money import line_revenue, money_sum, rounded_mean
from tillworks.schema import RATING
from tillworks.sources.shop import Shop, Source

# Key under which a dictionary source can supply a precomputed ``sales_per_product`` result.
PRODUCT_SALES = "product_sales"


def sales_per_product(lines: DataFrame) -> DataFrame:
    """Return ``units`` and ``revenue``, net of returns, for each product with an order line."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), money_sum(line_revenue()).alias("revenue")
    )


def users_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the users who have no orders."""
    return users.join(orders.select("user_id").distinct(), "user_id", "left_anti")


def sales_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Return the all-time order count and sum of header totals."""
    return Shop(spark, source).orders.agg(
        count("*").alias("total_pedidos"),
        money_sum("total_amount").alias("monto_total_recaudado"),
    )


def top_priced_products(
    spark: SparkSession, source: Source, top: int = 15
) -> DataFrame:
    """Return the products with the highest list prices."""
    products = Shop(spark, source).table("products")
    return (
        products.select("id", "name", "price").orderBy(desc("price"), "id").limit(top)
    )


def first_order_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each buyer's first order date, earliest first. Buyers sharing a name stay separate."""
    shop = Shop(spark, source)
    return (
        shop.orders.groupBy("user_id")
        .agg(F.min("order_date").alias("primer_pedido"))
        .join(shop.users, "user_id")
        .orderBy("primer_pedido", "user_id")
        .select("name", "primer_pedido")
    )


def average_ticket(spark: SparkSession, source: Source, year: int = 2024) -> DataFrame:
    """Return the average order value for a calendar year, or null if it has no orders."""
    # A date range is pushed down to the Parquet scan, whereas year(order_date) would not be.
    in_year = col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    mean = rounded_mean(F.sum("total_amount"), count("*"))
    return (
        Shop(spark, source)
        .orders.where(in_year)
        .agg(mean.alias(f"ticket_promedio_{year}"))
    )


def best_sellers(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return the top catalog products by units sold."""
    shop = Shop(spark, source)
    return (
        _product_sales(shop)
        .join(shop.products, "product_id")
        .select(
            col("product_id").alias("id"),
            col("product_name").alias("name"),
            col("units").alias("unidades_vendidas"),
        )
        .orderBy(desc("unidades_vendidas"), "id")
        .limit(top)
    )


def inactive_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name and email of users who signed up but never ordered."""
    shop = Shop(spark, source)
    return users_without_orders(shop.users, shop.orders).select("name", "email")


def reconcile_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each order's header total to the sum of its lines, excluding orders without lines."""
    shop = Shop(spark, source)
    line_summary = shop.lines.groupBy("order_id").agg(
        count_distinct("product_id").alias("items_distintos"),
        money_sum(line_revenue()).alias("total_calculado"),
    )
    return line_summary.join(shop.orders, "order_id").select(
        "order_id",
        "items_distintos",
        col("total_amount").alias("total_cabecera"),
        "total_calculado",
        reconciliation_status(col("total_amount"), col("total_calculado")).alias(
            "validacion"
        ),
    )


def sales_by_rating_band(
    spark: SparkSession, source: Source, bands: RatingBands = RATING_BANDS
) -> DataFrame:
    """Return the count of products with sales, their units and their revenue per rating band."""
    shop = Shop(spark, source)
    return (
        _product_sales(shop)
        .join(shop.products, "product_id", "left_semi")
        .join(shop.details, "product_id")
        .groupBy(rating_band(bands).alias("rango_rating"))
        .agg(
            count("*").alias("cantidad_productos"),
            F.sum("units").alias("unidades_vendidas"),
            money_sum("revenue").alias("revenue_total"),
        )
        .orderBy(desc("revenue_total"), "rango_rating")
    )


def top_spenders(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return the top spenders by the business definition, with the mean rating of their purchases.

    That definition adds an order's total once for each of its rated lines, which overstates
    spend; ``top_spenders_per_order`` counts each order once.
    """
    shop = Shop(spark, source)
    orders = shop.orders.join(_ratings_per_order(shop), "order_id")
    return _rank_spenders(
        orders, shop.users, col("total_amount") * col("rated_lines"), top
    )


def top_spenders_per_order(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Return the top spenders by actual amount paid, with the mean rating of their purchases."""
    shop = Shop(spark, source)
    orders = shop.orders.join(_ratings_per_order(shop), "order_id", "left")
    return _rank_spenders(orders, shop.users, col("total_amount"), top)


def stockout_risk(
    spark: SparkSession, source: Source, policy: StockPolicy = DEFAULT_STOCK_POLICY
) -> DataFrame:
    """Return highly rated products that have sales and are low on stock, lowest stock first."""
    shop = Shop(spark, source)
    return (
        shop.details.where(policy.at_risk())
        .join(_product_sales(shop), "product_id")
        .join(shop.products, "product_id")
        .join(shop.categories, "category_id")
        .select(
            col("product_id").alias("id"),
            col("product_name").alias("producto"),
            col("category_name").alias("categoria"),
            "rating",
            col("stock").alias("stock_actual"),
            col("units").alias("unidades_vendidas"),
            policy.level().alias("alerta_stock"),
        )
        .orderBy("stock_actual", desc("unidades_vendidas"), "id")
    )


def _product_sales(shop: Shop) -> DataFrame:
    precomputed = shop.given(PRODUCT_SALES)
    return sales_per_product(shop.lines) if precomputed is None else precomputed


def _ratings_per_order(shop: Shop) -> DataFrame:
    return (
        shop.lines.join(shop.details, "product_id")
        .groupBy("order_id")
        .agg(count("*").alias("rated_lines"), F.sum("rating").alias("rating_sum"))
    )


def _rank_spenders(
    orders: DataFrame, users: DataFrame, spend: Column, top: int
) -> DataFrame:
    mean_rating = rounded_mean(F.sum("rating_sum"), F.sum("rated_lines"), RATING)
    return (
        orders.groupBy("user_id")
        .agg(
            money_sum(spend).alias("total_gastado"),
            mean_rating.alias("rating_promedio_productos"),
        )
        .join(users, "user_id")
        .orderBy(desc("total_gastado"), "user_id")
        .limit(top)
        .select("name", "total_gastado", "rating_promedio_productos")
    )
