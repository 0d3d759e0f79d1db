"""Publishing all business reports in one job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.controls import control_totals
from tillworks.plans.reports import business
from tillworks.session import map_concurrently
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, scratch_scope
from tillworks.storage.warehouse import Version, Warehouse

_TABLES_READ = (
    "categories",
    "users",
    "products",
    "product_details",
    "orders",
    "order_items",
)

# Each report with the value whose sum lets a recipient verify their copy of it.
REPORT_CONTROLS = {
    business.sales_volume: "monto_total_recaudado",
    business.top_priced_products: "price",
    business.first_order_dates: "unix_date(primer_pedido)",
    business.average_ticket: "ticket_promedio_2024",
    business.best_sellers: "unidades_vendidas",
    business.inactive_users: "char_length(email)",
    business.reconcile_orders: "total_calculado",
    business.sales_by_rating_band: "revenue_total",
    business.top_spenders: "total_gastado",
    business.stockout_risk: "unidades_vendidas",
}


def business_report_pack(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Publish the ten reports, each as a table of its own name, replacing the previous pack.

    Returns the row count and control total of each report as published.
    """
    pack = Warehouse(spark, target_dir)
    shop = Shop(spark, source)
    tables = {name: shop.table(name) for name in _TABLES_READ}
    with scratch_scope(spark):
        tables[business.PRODUCT_SALES] = materialize(
            business.sales_per_product(shop.lines)
        )

        def stage(report: Callable[..., DataFrame]) -> Version:
            return pack.stage(report.__name__, report(spark, tables))

        staged = map_concurrently(spark, stage, REPORT_CONTROLS)
    pack.publish({report.__name__: version for report, version in staged.items()})
    published = {
        report.__name__: (pack.read(report.__name__), control)
        for report, control in REPORT_CONTROLS.items()
    }
    return control_totals(published).withColumnRenamed("table_name", "report")
