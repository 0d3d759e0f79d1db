"""Sales by geography, category and day, and the denormalized fact table for downstream reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    first,
    lead,
    least,
    lit,
    month,
    sequence,
    stack,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from tillworks.functions.dates import order_month
from tillworks.functions.money import line_revenue, money_sum, money_sum_or_zero
from tillworks.functions.text import fold_case_and_accents
from tillworks.operators.frames import union_all
from tillworks.operators.ordered import top_per_group
from tillworks.plans.reports.business import sales_per_product
from tillworks.schema import MONEY_SUM
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize
from tillworks.storage.warehouse import Warehouse


def sales_fact_build(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Write and return ``sales_fact``: every order line enriched with its dimension attributes.

    Unmatched lines are kept with null attributes. The table is partitioned by ``order_month``, and
    lines without an order go to the null partition. Orders and products are enriched first, so the
    lines are shuffled at most twice, and without any name columns. The tasks of the final join
    write the table, one file per task per month.
    """
    shop = Shop(spark, source)
    countries = shop.table("countries").select(
        "code", col("name").alias("country_name"), col("region").alias("country_region")
    )
    # One row per spelling of a known country code, so this stays small regardless of user count.
    country_lookup = (
        shop.users.select("country_code")
        .distinct()
        .join(countries, _matches_country("code"), "left")
        .join(_delivery_terms(shop), _matches_country("ships_to"), "left")
        .where("code IS NOT NULL OR ships_to IS NOT NULL")
        .select("country_code", "country_name", "country_region", "shipping_zone")
    )
    products = shop.products.join(shop.categories, "category_id", "left").join(
        shop.details, "product_id", "full"
    )
    fact = (
        shop.lines.join(
            shop.orders.join(shop.users, "user_id", "left"), "order_id", "left"
        )
        .join(products, "product_id", "left")
        .join(broadcast(country_lookup), "country_code", "left")
        .select(
            "line_id",
            "order_id",
            "product_id",
            "quantity",
            line_revenue().cast(MONEY_SUM).alias("revenue"),
            "order_date",
            "user_id",
            "country_name",
            "country_region",
            "shipping_zone",
            "product_name",
            col("price").alias("list_price"),
            col("slug").alias("category_slug"),
            "rating",
            order_month(),
        )
    )
    warehouse = Warehouse(spark, target_dir)
    warehouse.replace({"sales_fact": fact}, ["order_month"])
    return warehouse.read("sales_fact").drop("order_month")


def revenue_by_geography(spark: SparkSession, source: Source) -> DataFrame:
    """Compute buyers, orders, revenue and revenue per million people by country, region and overall.

    Orders with an unknown user or country are counted only in the grand total.
    """
    shop = Shop(spark, source)
    per_raw_code = (
        _sales_per_buyer(shop)
        .join(shop.users, "user_id", "left")
        .groupBy("country_code")
        .agg(*_geography_aggregates())
    )
    countries = shop.table("countries").withColumn(
        "country", fold_case_and_accents("code")
    )
    # Each buyer belongs to one country, so even buyer counts are additive across countries.
    per_country = materialize(
        per_raw_code.groupBy(fold_case_and_accents("country_code").alias("country"))
        .agg(*_geography_aggregates())
        .join(countries, "country", "full")
        .drop("country")
    )
    aggregates = [
        *_geography_aggregates(),
        zeroifnull(F.sum("population")).alias("population"),
    ]
    known_countries = per_country.where(col("code").isNotNull())
    levels = {
        "COUNTRY": known_countries.groupBy(col("code").alias("area")).agg(*aggregates),
        "REGION": known_countries.groupBy(col("region").alias("area")).agg(*aggregates),
        "ALL": per_country.agg(lit("ALL").alias("area"), *aggregates),
    }
    per_million = try_divide(col("revenue").cast("double") * 1_000_000, "population")
    return union_all(
        df.select(
            lit(level).alias("area_level"),
            "*",
            per_million.alias("revenue_per_million"),
        )
        for level, df in levels.items()
    )


def shipping_load_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, units and weight by shipping zone and due date.

    Returns are excluded. Lines without product details add no weight and are counted in
    ``unweighed_lines``.
    """
    shop = Shop(spark, source)
    shipments = (
        shop.lines.where(col("quantity") > 0)
        .join(shop.details, "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("weight")).alias("weight"),
            count_if(col("weight").isNull()).alias("unweighed_lines"),
        )
    )
    destinations = shop.users.join(_delivery_terms(shop), _matches_country("ships_to"))
    return (
        shipments.join(shop.orders, "order_id")
        .join(destinations, "user_id")
        .groupBy(
            "shipping_zone", date_add("order_date", "estimated_days").alias("due_date")
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("units").alias("units"),
            money_sum_or_zero("weight").alias("total_weight"),
            F.sum("unweighed_lines").alias("unweighed_lines"),
        )
    )


def shipping_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Report country codes that have users but no delivery terms, with their order totals.

    ``shipping_load_by_day`` cannot assign these orders to a shipping zone. Each code is reported
    using the spelling that sorts first.
    """
    shop = Shop(spark, source)
    return (
        shop.users.join(
            _delivery_terms(shop), _matches_country("ships_to"), "left_anti"
        )
        .join(_sales_per_buyer(shop), "user_id", "left")
        .groupBy(fold_case_and_accents("country_code").alias("country"))
        .agg(
            F.min("country_code").alias("country_code"),
            count("*").alias("users"),
            *_geography_aggregates(),
        )
        .drop("country")
    )


def category_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate units, revenue and discount by category and month, with prior-year revenue."""
    shop = Shop(spark, source)
    discount = col("quantity") * (col("price") - col("unit_price"))
    month_index = year("order_month") * 12 + month("order_month")
    prior_year_window = (
        Window.partitionBy("category_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    return (
        shop.lines.join(shop.orders, "order_id")
        .join(shop.products, "product_id")
        .groupBy("category_id", order_month())
        .agg(
            F.sum("quantity").alias("units"),
            money_sum(line_revenue()).alias("revenue"),
            money_sum(discount).alias("discount"),
        )
        .join(shop.categories, "category_id")
        .select(
            "category_id",
            "order_month",
            "category_name",
            "units",
            "revenue",
            "discount",
            first("revenue").over(prior_year_window).alias("revenue_year_before"),
        )
    )


def best_sellers_per_category(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """Return the ``top`` products by units sold in each category."""
    shop = Shop(spark, source)
    product_sales = (
        sales_per_product(shop.lines)
        .join(shop.products, "product_id")
        .join(shop.categories, "category_id", "left_semi")
    )
    top_products = top_per_group(
        product_sales, "category_id", [desc("units"), col("product_id")], top
    )
    return top_products.select(
        "category_id", "place", "product_id", "product_name", "units"
    )


def daily_sales_trend(spark: SparkSession, source: Source, days: int = 28) -> DataFrame:
    """Compute orders, revenue, rolling revenue and buyers, and cumulative revenue per calendar day.

    Orders are aggregated to one row per day before the window functions run, so their input size
    depends on the date range, not the number of orders.
    """
    orders = Shop(spark, source).orders
    date_bounds = orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    epoch_days = sequence(unix_date("first"), unix_date("last"))
    daily_sales = orders.groupBy("order_date").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    revenue = zeroifnull("amount").cast(MONEY_SUM)
    running_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        date_bounds.select(explode(epoch_days).alias("day"))
        .withColumn("order_date", date_from_unix_date("day"))
        .join(daily_sales, "order_date", "left")
        .join(_active_buyer_changes(orders, days), "order_date", "left")
        .select(
            "order_date",
            zeroifnull("orders").alias("order_count"),
            revenue.alias("revenue"),
            F.sum(revenue)
            .over(running_window.rowsBetween(1 - days, 0))
            .alias(f"revenue_{days}d"),
            F.sum("change").over(running_window).alias(f"buyers_{days}d"),
            F.sum(revenue).over(running_window).alias("revenue_to_date"),
        )
    )


def _active_buyer_changes(orders: DataFrame, days: int) -> DataFrame:
    """Compute the daily net change in the number of buyers who ordered in the last ``days`` days.

    Each order date starts an active interval that ends after ``days`` days or on the buyer's next
    order date, whichever comes first. This gives exact distinct counts without exploding each
    order into every window that contains it.
    """
    next_order_date = lead("order_date").over(
        Window.partitionBy("user_id").orderBy("order_date")
    )
    active_intervals = (
        orders.select("user_id", "order_date")
        .distinct()
        .withColumn("until", least(date_add("order_date", days), next_order_date))
    )
    deltas = stack(lit(2), "order_date", lit(1), "until", lit(-1))
    return (
        active_intervals.select(deltas.alias("order_date", "step"))
        .groupBy("order_date")
        .agg(F.sum("step").alias("change"))
    )


def _delivery_terms(shop: Shop) -> DataFrame:
    return shop.table("shipping_regions").select(
        col("country_code").alias("ships_to"), "shipping_zone", "estimated_days"
    )


def _matches_country(code_column: str) -> Column:
    return fold_case_and_accents("country_code") == fold_case_and_accents(code_column)


def _sales_per_buyer(shop: Shop) -> DataFrame:
    return shop.orders.groupBy("user_id").agg(
        lit(1).alias("buyers"),
        count("*").alias("order_count"),
        F.sum("total_amount").alias("revenue"),
    )


def _geography_aggregates() -> list[Column]:
    return [
        zeroifnull(F.sum("buyers")).alias("buyers"),
        zeroifnull(F.sum("order_count")).alias("order_count"),
        money_sum_or_zero("revenue").alias("revenue"),
    ]
