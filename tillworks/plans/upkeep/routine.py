"""Incremental warehouse maintenance between full loads, run as a single job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, date_format, lit, trunc

from tillworks.functions.dates import order_month
from tillworks.operators.controls import control_totals
from tillworks.operators.frames import union_all
from tillworks.operators.sales_totals import sales_totals
from tillworks.plans.loading.enrichment import upsert_details
from tillworks.plans.upkeep.orders import (
    MONTHLY_SALES,
    expected_totals,
    upsert_orders,
    stage_repair,
    stage_summary,
    with_expected_total,
)
from tillworks.schema import (
    ARRIVAL_COLUMNS,
    ORDER_ITEMS,
    ORDER_TOTAL,
    ORDERS,
    PRODUCT_DETAILS,
    PRODUCTS,
    SENT_COLUMNS,
)
from tillworks.session import map_concurrently
from tillworks.sources.feed import valid_readings
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch, scratch_scope
from tillworks.storage.warehouse import Version, Warehouse


def run_incremental_update(
    warehouse: Warehouse,
    order_messages: DataFrame,
    responses: DataFrame,
    totals: DataFrame | None = None,
    repaired: bool = False,
) -> None:
    """Upsert order messages and feed pages, repair order totals and refresh the sales summary.

    All tables are published atomically. Stored rows keep their sent or fetched timestamp, so runs
    are idempotent and can be applied in any order.

    Consecutive runs can share ``totals``, the ``expected_totals`` of the stored order items. After
    the first run, set ``repaired`` to skip the stored orders and check only the totals of incoming
    messages.
    """
    if totals is None:
        totals = expected_totals(warehouse.read(ORDER_ITEMS.name))

    def stage_orders() -> dict[str, Version]:
        orders = warehouse.read(ORDERS.name, SENT_COLUMNS)
        if repaired:
            orders = orders.withColumn("line_total", lit(None).cast(ORDER_TOTAL))
        else:
            orders = with_expected_total(orders, totals)
        versions, _ = stage_repair(
            warehouse, upsert_orders(orders, order_messages, totals)
        )
        summary = sales_totals(
            warehouse.read_version(versions[ORDERS.name]), order_month()
        )
        return versions | stage_summary(warehouse, versions[ORDERS.name], summary)

    def stage_details() -> dict[str, Version]:
        details = warehouse.read(PRODUCT_DETAILS.name, ARRIVAL_COLUMNS)
        products = warehouse.read(PRODUCTS.name).withColumnRenamed("id", "product_id")
        merged = upsert_details(details, valid_readings(responses), products)
        staged = warehouse.stage(PRODUCT_DETAILS.name, merged)
        return {PRODUCT_DETAILS.name: staged.showing(PRODUCT_DETAILS.columns)}

    with scratch_scope(warehouse.spark):
        results = map_concurrently(
            warehouse.spark, lambda step: step(), (stage_orders, stage_details)
        )
    warehouse.publish(results[stage_orders] | results[stage_details])


@releasing_scratch
def warehouse_upkeep(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Process a backlog of order messages and feed pages in monthly batches, newest first.

    Returns control totals for the stored tables: the monthly count and total of the orders and of
    their summary, and the row count and sum of all measures of the product details.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    seed_tables = (ORDERS, ORDER_ITEMS, PRODUCTS, PRODUCT_DETAILS)
    warehouse.seed({table.name: shop.table(table.name) for table in seed_tables})
    order_messages = shop.table("incoming_orders")
    responses = shop.table("feed_pages")
    months = order_messages.select(_truncate_to_month("sent_at")).union(
        responses.select(_truncate_to_month("fetched_at"))
    )
    months_desc = sorted(
        (row.month for row in months.dropna().distinct().collect()), reverse=True
    )
    # Order items do not change between runs, so aggregate them only once.
    totals = expected_totals(warehouse.read(ORDER_ITEMS.name))
    if len(months_desc) > 1:
        totals = materialize(totals)
    # With no input, still run once to repair the totals and write the summary.
    for month in months_desc or [None]:
        monthly_inputs = _filter_by_month(
            order_messages, "sent_at", month
        ), _filter_by_month(responses, "fetched_at", month)
        run_incremental_update(
            warehouse, *monthly_inputs, totals, repaired=month in months_desc[1:]
        )
    return _stored_state(warehouse)


def _truncate_to_month(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month").alias("month")


def _filter_by_month(
    df: DataFrame, timestamp_col: str, month: date | None
) -> DataFrame:
    """Filter to one month with a range predicate that can be pushed down to the Parquet scan."""
    first_day = lit(month).cast("date")
    start, end = (
        day.cast("timestamp_ntz") for day in (first_day, add_months(first_day, 1))
    )
    return df.where((col(timestamp_col) >= start) & (col(timestamp_col) < end))


def _stored_state(warehouse: Warehouse) -> DataFrame:
    summaries = {
        ORDERS.name: sales_totals(warehouse.read(ORDERS.name), order_month()),
        MONTHLY_SALES: warehouse.read(MONTHLY_SALES),
    }
    monthly_totals = [
        summary.select(
            lit(name).alias("table_name"),
            date_format("order_month", "yyyy-MM").alias("period"),
            col("order_count").alias("row_count"),
            col("revenue").alias("control_total"),
        )
        for name, summary in summaries.items()
    ]
    details_control = (warehouse.read(PRODUCT_DETAILS.name), "stock + rating + weight")
    details_totals = control_totals({PRODUCT_DETAILS.name: details_control}).withColumn(
        "period", lit("ALL")
    )
    return union_all([*monthly_totals, details_totals])
