"""Land the product feed's raw pages and inspect the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr, lit, when, zeroifnull

from tillworks.errors import FeedUnreachableError
from tillworks.operators.frames import small_frame
from tillworks.schema import PRODUCT_DETAILS
from tillworks.sources import feed
from tillworks.sources.feed_client import Transport, fetch_feed, http_transport
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize
from tillworks.storage.warehouse import Warehouse


def land_feed(
    warehouse: Warehouse, endpoints: DataFrame, transport: Transport
) -> DataFrame:
    """Fetch ``endpoints``, append the responses to the ``feed_pages`` table and return them."""
    responses = fetch_feed(
        endpoints, transport, after_page_id=_get_max_landed_id(warehouse, "page_id")
    )
    if "feed_pages" in warehouse:
        warehouse.append("feed_pages", responses)
    else:
        warehouse.replace({"feed_pages": responses})
    return responses


def fetch_from_service(
    warehouse: Warehouse, url: str, transport: Transport
) -> DataFrame:
    """Land one new fetch of the feed at ``url``; raise if the service never responds."""
    endpoint = (_get_max_landed_id(warehouse, "fetch_id") + 1, url)
    endpoints = small_frame(
        warehouse.spark, [endpoint], "fetch_id bigint, endpoint string"
    )
    responses = land_feed(warehouse, endpoints, transport)
    if responses.where(col("body").isNotNull()).isEmpty():
        raise FeedUnreachableError(f"no answer from {url}")
    return responses


def fetch_live_feed(
    spark: SparkSession,
    feed_url: str,
    target_dir: str,
    transport: Transport | None = None,
) -> DataFrame:
    """Land one fetch of the live feed for later enrichment and return its pagination summary."""
    warehouse = Warehouse(spark, target_dir)
    return summarize_fetches(
        fetch_from_service(warehouse, feed_url, transport or http_transport())
    )


def summarize_fetches(responses: DataFrame) -> DataFrame:
    """Summarize each fetch: responses received, pages and records used, and completion status."""
    pages = materialize(feed.parse_pages(responses).drop("body", "records"))
    pagination_stats = (
        feed.walk_fetches(pages)
        .groupBy("fetch_id")
        .agg(
            count("page_id").alias("pages_walked"),
            zeroifnull(F.sum("record_count")).alias("records_fetched"),
            expr(
                "max_by(total, page_skip) FILTER (WHERE page_id IS NOT NULL) AS last_total"
            ),
            every(col("page_id").isNotNull()).alias("complete"),
        )
    )
    return (
        pages.groupBy("fetch_id")
        .agg(count("*").alias("responses"))
        .join(pagination_stats, "fetch_id")
    )


def feed_page_walk(spark: SparkSession, source: Source) -> DataFrame:
    """Report the pagination progress and completion status of each landed fetch."""
    return summarize_fetches(Shop(spark, source).table("feed_pages"))


def feed_flatten_records(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten readable pages into typed records; missing values become 0 and invalid ones null."""
    pages = feed.parse_pages(Shop(spark, source).table("feed_pages"))
    return feed.flatten_pages(pages).select(
        "page_id", "pos", *PRODUCT_DETAILS.columns, "valid"
    )


def feed_catalog_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each product by whether it appears in the feed, the catalog or both."""
    shop = Shop(spark, source)
    feed_stats = (
        feed.flatten_pages(feed.parse_pages(shop.table("feed_pages")))
        .where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(count("*").alias("mentions"), F.max("fetched_at").alias("last_fetched"))
    )
    catalog = shop.products.select("product_id", lit(True).alias("in_catalog"))
    coverage = (
        when(col("in_catalog").isNull(), "UNKNOWN")
        .when(col("mentions").isNull(), "NOT_IN_FEED")
        .otherwise("KNOWN")
    )
    return feed_stats.join(catalog, "product_id", "full").select(
        "product_id",
        coverage.alias("coverage"),
        zeroifnull("mentions").alias("record_count"),
        col("last_fetched").cast("date").alias("last_seen"),
    )


def _get_max_landed_id(warehouse: Warehouse, id_column: str) -> int:
    if "feed_pages" not in warehouse:
        return 0
    return warehouse.read("feed_pages").agg(F.max(id_column)).first()[0] or 0
