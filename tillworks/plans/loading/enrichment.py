"""Populate the product details from the feed and track their history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, struct, when

from tillworks.operators.integrity import null_columns
from tillworks.operators.merge import earliest_per_key, latest_per_key, upsert
from tillworks.operators.ordered import (
    FirstAfter,
    LastBefore,
    SumBefore,
    range_partition_rows,
)
from tillworks.schema import ARRIVAL_COLUMNS, ARRIVAL_ORDER, PRODUCT_DETAILS
from tillworks.sources import feed
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch, scratch_scope
from tillworks.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def enrich_products(
    warehouse: Warehouse, responses: DataFrame, products: DataFrame
) -> None:
    """Upsert the details of ``products`` from successful fetches; each fetch is all-or-nothing.

    A fetch succeeds if its pagination completes, every record on the visited pages has an id, and
    the records of catalog products are valid. Records of unknown products are dropped without
    validation. Failed fetches are written to ``failed_fetches`` with their first failure cause.
    """
    with scratch_scope(warehouse.spark):
        visited_offsets, records = _parse_fetches(responses)
        warehouse.replace(
            {"failed_fetches": _find_failed_fetches(visited_offsets, records, products)}
        )
        failed_fetches = warehouse.read("failed_fetches")
        if failure_count := failed_fetches.count():
            log.warning(
                "%d fetches failed; see failed_fetches in %s",
                failure_count,
                warehouse.root,
            )

        accepted_records = records.where("valid").join(
            failed_fetches, "fetch_id", "left_anti"
        )
        details = warehouse.read(PRODUCT_DETAILS.name, ARRIVAL_COLUMNS)
        warehouse.rewrite(
            PRODUCT_DETAILS, upsert_details(details, accepted_records, products)
        )


def upsert_details(
    details: DataFrame, records: DataFrame, products: DataFrame
) -> DataFrame:
    """Upsert each catalog product's latest record into ``details``, keeping the arrival columns."""
    latest_records = latest_per_key(
        records.select(*PRODUCT_DETAILS.columns, *ARRIVAL_ORDER),
        ["product_id"],
        ARRIVAL_ORDER,
    )
    updates = materialize(feed.keep_known_products(latest_records, products))
    return upsert(details, updates, "product_id", ARRIVAL_ORDER)


def product_enrichment(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Populate an initially empty details table from the successful fetches and return it."""
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    warehouse.ensure(PRODUCT_DETAILS)
    enrich_products(warehouse, shop.table("feed_pages"), shop.products)
    return warehouse.read(PRODUCT_DETAILS.name)


def feed_failed_fetches(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fetch that enrichment would skip, with its first failure's position and cause."""
    shop = Shop(spark, source)
    return _find_failed_fetches(
        *_parse_fetches(shop.table("feed_pages")), shop.products
    )


def product_details_upsert(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Upsert feed records into a copy of the existing details, skipping only the invalid records.

    A record never overwrites one that arrived later, even if that one was merged by an earlier
    run. Returns the stored table with the ``action`` taken for each product.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    details = shop.kept_in(warehouse, PRODUCT_DETAILS.name, ARRIVAL_COLUMNS)
    valid_records = feed.valid_readings(shop.table("feed_pages"))
    with scratch_scope(spark):
        merged = upsert_details(details, valid_records, shop.products)
        return warehouse.rewrite(PRODUCT_DETAILS, merged).drop(*ARRIVAL_ORDER)


@releasing_scratch
def product_detail_history(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each product's stock, rating and weight.

    A new version starts whenever a valid record differs from the one that arrived before it.
    """
    shop = Shop(spark, source)
    valid_records = feed.valid_readings(shop.table("feed_pages"))
    catalog_records = materialize(
        feed.keep_known_products(valid_records, shop.products)
    )
    measures = struct(*feed.MEASURES)
    versions = (
        range_partition_rows(catalog_records, ARRIVAL_ORDER, group_by=["product_id"])
        .with_columns(previous=LastBefore(measures))
        .where(~measures.eqNullSafe(col("previous")))
        .with_columns(earlier=SumBefore(lit(1)), valid_to=FirstAfter(col("fetched_at")))
    )
    history = versions.rows.select(
        "product_id",
        (col("earlier") + 1).alias("version_no"),
        *feed.MEASURES,
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )
    warehouse = Warehouse(spark, target_dir)
    warehouse.replace({"product_detail_history": history})
    return warehouse.read("product_detail_history")


def _parse_fetches(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the page offsets each fetch visits and their records, parsing each page once."""
    parsed = materialize(
        feed.flatten_pages(feed.parse_pages(responses), keep_empty=True)
    )
    visited_offsets = materialize(
        feed.walk_fetches(parsed.where("pos IS NULL OR pos = 0"))
    )
    records = parsed.where("pos IS NOT NULL").join(
        visited_offsets, "page_id", "left_semi"
    )
    return visited_offsets, records


def _find_failed_fetches(
    visited_offsets: DataFrame, records: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each failed fetch with the position and ``cause`` of its first failure."""
    position_columns = ["fetch_id", "page_skip", "pos"]
    invalid_records = records.where(~col("valid"))
    missing_ids = invalid_records.where(col("product_id").isNull()).select(
        *position_columns, lit("record without an id").alias("cause")
    )
    error_message = format_string(
        "invalid %s for product %d", null_columns(feed.MEASURES), "product_id"
    )
    invalid_values = feed.keep_known_products(invalid_records, products).select(
        *position_columns, error_message.alias("cause")
    )
    incomplete_fetches = visited_offsets.where(col("page_id").isNull()).select(
        "fetch_id",
        "page_skip",
        lit(None).cast("int").alias("pos"),
        when(col("over_limit"), "page beyond the limits of the JSON parser")
        .otherwise("no readable page")
        .alias("cause"),
    )
    failures = missing_ids.unionByName(invalid_values).unionByName(incomplete_fetches)
    return earliest_per_key(failures, ["fetch_id"], ["page_skip", "pos"])
