"""End-to-end load: create the tables, reload them from CSV, enrich the products and verify."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillworks.errors import ExportRefusedError, FeedUnreachableError, FetchFailedError
from tillworks.operators.controls import verify_tables
from tillworks.plans.loading.enrichment import enrich_products
from tillworks.plans.loading.feed_jobs import fetch_from_service
from tillworks.plans.loading.refresh import (
    NEWEST_EXPORT,
    apply_export,
    check_exports,
    report_rejections,
)
from tillworks.plans.reports.business import stockout_risk
from tillworks.sources.csv_files import read_export_folder
from tillworks.sources.feed_client import Transport, http_transport
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import scratch_scope
from tillworks.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_warehouse(
    warehouse: Warehouse,
    export_lines: DataFrame,
    read_feed: Callable[[], DataFrame],
    database: str | None = None,
) -> bool:
    """Run all load phases for the latest export in ``export_lines``; return whether it was valid.

    A rejected export leaves all eight tables unchanged. The feed is read only after the export is
    published, so if ``read_feed`` fails, the seven loaded tables remain and the product details
    are empty. Rerun the load to recover.
    """
    warehouse.create_tables(database)
    exports = check_exports(warehouse, export_lines, NEWEST_EXPORT)
    report_rejections(warehouse, exports)
    is_loaded = any(apply_export(warehouse, export) for export in exports)
    if is_loaded:
        enrich_products(warehouse, read_feed(), _stored(warehouse).products)
    return is_loaded


def load_from_files(
    spark: SparkSession,
    csv_dir: str,
    feed_url: str,
    target_dir: str,
    database: str | None = None,
    transport: Transport | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Build the warehouse from a CSV directory and the live feed; return the verification report.

    Raises a ``LoadError`` if the export is rejected or the single feed fetch fails.
    """
    warehouse = Warehouse(spark, target_dir)

    def read_feed() -> DataFrame:
        return fetch_from_service(warehouse, feed_url, transport or http_transport())

    with scratch_scope(spark):
        lines = read_export_folder(
            spark, csv_dir, newest_only=True, multiline=multiline
        )
        if not load_warehouse(warehouse, lines, read_feed, database):
            raise ExportRefusedError(
                f"{csv_dir} holds no sound export; see export_refusals"
            )
    if failure := warehouse.read("failed_fetches").first():
        raise FetchFailedError(
            f"{failure.cause} at offset {failure.page_skip} of {feed_url}"
        )
    return _verify_warehouse(warehouse)


def warehouse_build(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the warehouse from the latest landed export and the landed feed pages.

    Returns the row count, status and control total of each stored table.
    """
    warehouse = Warehouse(spark, target_dir)
    _load_landed(warehouse, Shop(spark, source), database)
    return _verify_warehouse(warehouse)


def raw_to_stockout_risk(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and report its stock-out risks; a rejected export yields no rows."""
    warehouse = Warehouse(spark, target_dir)
    is_loaded = _load_landed(warehouse, Shop(spark, source))
    return stockout_risk(spark, warehouse.root).where(lit(is_loaded))


def warehouse_restart(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Rehearse the recovery from a feed outage, on a copy of the shop's tables.

    A first load is cut off from the feed and fails; a second one simply runs again. Returns each
    table's row count and status at both stages, ``stopped`` and ``rerun``.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    warehouse.seed(shop.warehouse_tables())
    try:
        with scratch_scope(spark):
            load_warehouse(warehouse, shop.newest_export_lines(), _simulate_feed_outage)
    except FeedUnreachableError as error:
        log.error("the load stopped after the CSV reload: %s", error)
    stopped_report = _verify_warehouse(warehouse).withColumn("stage", lit("stopped"))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    _load_landed(reopened_warehouse, shop)
    rerun_report = _verify_warehouse(reopened_warehouse).withColumn(
        "stage", lit("rerun")
    )
    return stopped_report.unionByName(rerun_report).select(
        "stage", "table_name", "row_count", "status"
    )


def _load_landed(warehouse: Warehouse, shop: Shop, database: str | None = None) -> bool:
    with scratch_scope(warehouse.spark):
        lines = shop.newest_export_lines()
        return load_warehouse(
            warehouse, lines, lambda: shop.table("feed_pages"), database
        )


def _simulate_feed_outage() -> DataFrame:
    raise FeedUnreachableError("the feed is cut off for this rehearsal")


def _stored(warehouse: Warehouse) -> Shop:
    return Shop(warehouse.spark, warehouse.root)


def _verify_warehouse(warehouse: Warehouse) -> DataFrame:
    return verify_tables(_stored(warehouse).warehouse_tables())
