"""Append, upsert and repair stored orders, and maintain their monthly sales summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, struct, trunc, zeroifnull

from tillworks.functions.dates import order_month
from tillworks.functions.money import money_sum_or_zero
from tillworks.operators.frames import small_frame
from tillworks.operators.merge import earliest_per_key, replace_keys, upsert
from tillworks.operators.sales_totals import adjust_totals, sales_totals
from tillworks.plans.quality.order_checks import line_totals, with_line_total
from tillworks.schema import (
    MONEY_SUM,
    ORDER_ITEMS,
    ORDER_TOTAL,
    ORDERS,
    SENT_COLUMNS,
    SENT_ORDER,
)
from tillworks.sources.messages import get_latest_order_versions, deduplicate_messages
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, scratch_scope
from tillworks.storage.warehouse import Version, Warehouse

MONTHLY_SALES = "monthly_sales"
# The orders snapshot that the monthly summary reflects. It shares the orders table's data files.
_SUMMARISED_ORDERS = "summarised_orders"
_AUDIT_TABLE = "order_total_audit"


def order_bulk_append(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Append new incoming orders, batched by the month in which they were sent.

    A message is rejected if it contains a null, or if its id is already stored or appears in an
    earlier message. All batches are validated together, so stored ids are read only once. Returns
    each batch's received and appended counts, appended amount and resulting table row count.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    warehouse.seed({ORDERS.name: shop.table(ORDERS.name)})
    existing = warehouse.read(ORDERS.name)
    sent_month = trunc(col("sent_at").cast("date"), "month")
    messages = shop.table("incoming_orders").withColumn("batch_month", sent_month)
    first_versions = earliest_per_key(messages.dropna(), ["id"], SENT_ORDER)
    distinct_messages = deduplicate_messages(
        messages.select("batch_month", "message_id")
    )
    report, rows_after = [], existing.count()
    with scratch_scope(spark):
        accepted = materialize(
            first_versions.join(existing, "id", "left_anti"),
            partition_by=["batch_month"],
        )
        batch_stats = (
            distinct_messages.unionByName(
                accepted.select("batch_month", "total_amount"), True
            )
            .groupBy("batch_month")
            .agg(count("message_id"), money_sum_or_zero("total_amount"))
        )
        for month, received_count, amount in sorted(batch_stats.collect()):
            batch = accepted.where(col("batch_month") == month)
            appended_count = warehouse.append(ORDERS.name, batch, hidden=SENT_ORDER)
            rows_after += appended_count
            report.append((month, received_count, appended_count, amount, rows_after))
    return small_frame(
        spark,
        report,
        "batch_month date, offered bigint, appended bigint, appended_amount decimal(38,2), "
        "rows_after bigint",
    )


def order_upsert(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently sent version of each incoming order into the stored orders.

    A late-arriving message never overwrites a newer one, even one merged by a previous run.
    Returns the stored table with the ``action`` taken for each order.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    orders = shop.kept_in(warehouse, ORDERS.name, SENT_COLUMNS)
    with scratch_scope(spark):
        merged = upsert_orders(orders, shop.table("incoming_orders"))
        return warehouse.rewrite(ORDERS, merged).drop(*SENT_ORDER)


def order_total_repair(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Set each header total to the sum of the order's lines, and return the changes.

    Uses the target's orders and lines where they already exist. Orders without lines, or whose sum
    overflows the column type, are left unchanged. The changes are appended to
    ``order_total_audit`` in the same commit that replaces the orders.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    orders = shop.kept_in(warehouse, ORDERS.name, SENT_COLUMNS)
    totals = expected_totals(shop.kept_in(warehouse, ORDER_ITEMS.name))
    release, changes = stage_repair(warehouse, with_expected_total(orders, totals))
    warehouse.publish(release)
    return changes


def monthly_sales_refresh(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming orders and incrementally refresh the ``monthly_sales`` table.

    An updated order's old version is subtracted from its month and the new version is added to its
    own; other months are unchanged. The summary is fully recomputed only on the first run, or when
    a load or another job has changed the orders since the last refresh. Returns each month's
    totals before and after this run.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    orders = shop.kept_in(warehouse, ORDERS.name, SENT_COLUMNS)
    is_current = warehouse.version(_SUMMARISED_ORDERS) == warehouse.version(ORDERS.name)
    is_current |= MONTHLY_SALES not in warehouse
    recomputed_summary = sales_totals(orders, order_month())
    warehouse.seed({MONTHLY_SALES: recomputed_summary})
    previous_summary = warehouse.read(MONTHLY_SALES)

    with scratch_scope(spark):
        summary = previous_summary if is_current else materialize(recomputed_summary)
        merged = warehouse.stage(
            ORDERS.name, upsert_orders(orders, shop.table("incoming_orders"))
        )
        upserted = materialize(
            warehouse.read_version(merged).where("action <> 'UNCHANGED'")
        )
        updated_months = adjust_totals(
            summary, order_month(), upserted, orders.join(upserted, "id", "left_semi")
        )
        summary = replace_keys(summary, materialize(updated_months), ["order_month"])
        warehouse.publish(
            stage_summary(warehouse, merged, summary.where("order_count > 0"))
        )

    previous_totals = previous_summary.select(
        "order_month", struct("order_count", "revenue").alias("before")
    )
    return (
        warehouse.read(MONTHLY_SALES)
        .join(previous_totals, "order_month", "full")
        .select(
            "order_month",
            zeroifnull("before.order_count").alias("orders_before"),
            zeroifnull("before.revenue").cast(MONEY_SUM).alias("revenue_before"),
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("revenue").cast(MONEY_SUM).alias("revenue"),
            "mean_ticket",
        )
    )


def upsert_orders(
    orders: DataFrame, messages: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Upsert the latest complete message per id into ``orders``, sequenced by ``SENT_ORDER``.

    If ``orders`` has a ``line_total`` column, pass ``totals`` to add it to the messages as well.
    Joining the totals after the merge would shuffle all rows a second time.
    """
    updates = materialize(get_latest_order_versions(messages))
    if totals is not None:
        # Force a sort-merge join: Spark cannot estimate this join's output size and would
        # otherwise build a hash table from the stored orders.
        updates = with_expected_total(updates, totals).hint("merge")
    return upsert(orders, updates, "id", SENT_ORDER)


def expected_totals(lines: DataFrame) -> DataFrame:
    """Return ``line_totals`` cast to the order total type, with null on overflow."""
    return line_totals(lines).withColumn(
        "line_total", col("line_total").try_cast(ORDER_TOTAL)
    )


def with_expected_total(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``line_total`` from ``expected_totals`` to orders that use the stored column names."""
    joined = with_line_total(orders.withColumnRenamed("id", "order_id"), totals)
    return joined.withColumnRenamed("order_id", "id")


def stage_repair(
    warehouse: Warehouse, orders: DataFrame
) -> tuple[dict[str, Version], DataFrame]:
    """Stage the repaired ``orders`` and audit rows; return the versions to publish and the changes.

    Each order's total is replaced by its ``line_total`` unless that is null.
    """
    repaired = orders.select(
        "id",
        "user_id",
        "order_date",
        coalesce("line_total", "total_amount").alias("total_amount"),
        col("total_amount").alias("old_total"),
        *SENT_ORDER,
    )
    staged = warehouse.stage(ORDERS.name, repaired)
    changes = (
        warehouse.read_version(staged)
        .selectExpr("id AS order_id", "old_total", "total_amount AS new_total")
        .withColumn("difference", col("new_total") - col("old_total"))
        .where(col("difference") != 0)
    )
    audit_version = warehouse.stage_append(_AUDIT_TABLE, changes)
    return {
        ORDERS.name: staged.showing(ORDERS.columns),
        _AUDIT_TABLE: audit_version,
    }, changes


def stage_summary(
    warehouse: Warehouse, orders: Version, summary: DataFrame
) -> dict[str, Version]:
    """Stage the monthly ``summary`` and return the versions to publish, including ``orders``."""
    order_versions = dict.fromkeys(
        (ORDERS.name, _SUMMARISED_ORDERS), orders.showing(ORDERS.columns)
    )
    return order_versions | {MONTHLY_SALES: warehouse.stage(MONTHLY_SALES, summary)}
