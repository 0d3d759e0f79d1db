"""Streaming jobs that incrementally update order reports from orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, zeroifnull

from tillworks.functions.dates import order_month
from tillworks.functions.labels import reconciliation_status
from tillworks.functions.money import line_revenue, money_sum
from tillworks.operators.frames import near
from tillworks.operators.ordered import top_per_group
from tillworks.operators.sales_totals import adjust_totals
from tillworks.plans.reports.business import users_without_orders
from tillworks.sources.messages import get_latest_order_versions, filter_newer_versions
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, output_folder
from tillworks.streaming.runner import AVAILABLE_NOW, Pace, open_stream, run_stream
from tillworks.streaming.sinks import KeyedTable

_DAILY_SALES_SCHEMA = "order_date date, order_count bigint, revenue decimal(38,2), mean_ticket decimal(12,2)"
_MONTHLY_UNITS_SCHEMA = (
    "order_month date, product_id bigint, product_name string, units bigint"
)
_RANKING_SCHEMA = (
    "order_month date, place int, product_id bigint, product_name string, units bigint"
)


def stream_sales_volume(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily order count, revenue and average order value from incoming orders.

    Only the most recently sent version of an order is counted. A newer version retracts the
    previous one from that day's totals and is added to its own day, which a streaming aggregation
    cannot do. Duplicates and stale versions are ignored.
    """
    output_dir = output_folder(spark, target_dir)
    order_stream = open_stream(
        spark, Shop(spark, source), "incoming_orders", output_dir, pace
    )
    orders = KeyedTable(spark, f"{output_dir}/orders", order_stream.schema, ["id"])
    daily_sales = KeyedTable(
        spark, f"{output_dir}/daily_sales", _DAILY_SALES_SCHEMA, ["order_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(get_latest_order_versions(batch_df))
        existing = materialize(orders.before(batch_id, incoming))
        orders.update(filter_newer_versions(incoming, existing), batch_id)
        added = orders.added_in(batch_id)
        retracted = existing.join(added, "id", "left_semi")
        totals = adjust_totals(
            daily_sales.read(batch_id - 1), col("order_date"), added, retracted
        )
        daily_sales.update(totals, batch_id, withdraw=col("order_count") == 0)

    run_stream(order_stream, process_batch, output_dir, pace)
    return daily_sales.read()


def stream_first_orders(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the earliest incoming order for each user who had no previous orders.

    A late-arriving row can still replace a user's stored first order.
    """
    output_dir = output_folder(spark, target_dir)
    shop = Shop(spark, source)
    inactive = materialize(
        users_without_orders(shop.users, shop.orders).select("user_id", "name")
    )
    order = struct(
        col("order_date").alias("first_order_date"), col("id").alias("order_id")
    )
    updates = (
        open_stream(spark, shop, "incoming_orders", output_dir, pace)
        .dropna()
        .groupBy("user_id")
        .agg(F.min(order).alias("earliest"))
        .join(inactive, "user_id")
        .select("user_id", "name", "earliest.order_id", "earliest.first_order_date")
    )
    first_orders = KeyedTable(
        spark, f"{output_dir}/first_orders", updates.schema, ["user_id"]
    )
    run_stream(updates, first_orders.update, output_dir, pace)
    return first_orders.read()


def stream_order_reconciliation(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each order's reconciliation status as headers and lines arrive independently.

    Both streams are unioned into one aggregation, whose state is three numbers per order. A
    stream-stream join would have to retain every line in state indefinitely.
    """
    output_dir = output_folder(spark, target_dir)
    shop = Shop(spark, source)
    headers = open_stream(spark, shop, "orders", output_dir, pace).select(
        col("id").alias("order_id"), "total_amount"
    )
    lines = open_stream(spark, shop, "order_items", output_dir, pace).select(
        "order_id", line_revenue().alias("line_amount")
    )
    status = reconciliation_status(col("total_cabecera"), col("total_calculado"))
    statuses = (
        headers.unionByName(lines, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count("line_amount").alias("line_count"),
            F.max("total_amount").alias("total_cabecera"),
            money_sum("line_amount").alias("total_calculado"),
        )
        .withColumn("validacion", status)
    )
    status_table = KeyedTable(
        spark, f"{output_dir}/order_status", statuses.schema, ["order_id"]
    )
    run_stream(statuses, status_table.update, output_dir, pace)
    return status_table.read()


def stream_best_sellers(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    top: int = 5,
) -> DataFrame:
    """Maintain each month's best-selling products from the order line stream.

    Returns can drop a product from the ranking, so unit totals are stored for all products, and
    the months affected by each micro-batch are re-ranked. The joins run inside ``foreachBatch``,
    where adaptive query execution (AQE) can split skewed keys; a stateful stream cannot use AQE.
    """
    output_dir = output_folder(spark, target_dir)
    shop = Shop(spark, source)
    key_columns = ["order_month", "product_id"]
    units = KeyedTable(
        spark, f"{output_dir}/monthly_units", _MONTHLY_UNITS_SCHEMA, key_columns
    )
    ranking = KeyedTable(
        spark, f"{output_dir}/best_sellers", _RANKING_SCHEMA, ["order_month", "place"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df.select("order_id", "product_id", "quantity"))
        products = near(shop.products, lines, "product_id").select(
            "product_id", "product_name"
        )
        batch_units = materialize(
            lines.join(near(shop.orders, lines, "order_id"), "order_id")
            .groupBy(order_month(), "product_id")
            .agg(F.sum("quantity").alias("sold"))
            .join(products, "product_id")
        )
        previous_units = units.before(batch_id, batch_units).select(
            *key_columns, "units"
        )
        updated_units = batch_units.join(previous_units, key_columns, "left").select(
            *key_columns,
            "product_name",
            (zeroifnull("units") + col("sold")).alias("units"),
        )
        units.update(updated_units, batch_id)
        candidates = units.before(
            batch_id + 1, batch_units.select("order_month").distinct()
        )
        ranked = top_per_group(
            candidates, "order_month", [desc("units"), col("product_id")], top
        )
        ranking.update(ranked, batch_id)

    run_stream(
        open_stream(spark, shop, "order_items", output_dir, pace),
        process_batch,
        output_dir,
        pace,
    )
    return ranking.read()
