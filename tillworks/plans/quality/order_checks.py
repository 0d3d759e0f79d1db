"""Data quality checks for stored orders: duplicate detection and header-to-line reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when, xxhash64

from tillworks.functions.dates import order_month
from tillworks.functions.money import line_revenue, money_sum, money_sum_or_zero
from tillworks.operators.frames import join_skewed_lookup, union_all
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize

_HEADER_COLUMNS = ["user_id", "order_date", "total_amount"]
_LINE_COLUMNS = ["product_id", "quantity", "unit_price"]


def line_totals(lines: DataFrame) -> DataFrame:
    """Return ``line_total``, the exact sum of line revenue, for each ``order_id`` with lines."""
    return lines.groupBy("order_id").agg(money_sum(line_revenue()).alias("line_total"))


def with_line_total(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each order's ``line_total`` from ``line_totals``, or null if the order has no lines."""
    return orders.join(totals, "order_id", "left")


def reconciliation_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile header and line totals, returning match counts and discrepancies per month."""
    shop = Shop(spark, source)
    header_total = col("total_amount")
    gap = header_total - col("line_total")
    has_no_lines = col("line_total").isNull()
    return (
        with_line_total(shop.orders, line_totals(shop.lines))
        .groupBy(order_month())
        .agg(
            count("*").alias("order_count"),
            count_if(has_no_lines).alias("without_lines"),
            count_if(gap == 0).alias("matching"),
            count_if(gap != 0).alias("mismatching"),
            money_sum_or_zero(gap).alias("net_gap"),
            money_sum_or_zero(F.abs(gap)).alias("absolute_gap"),
            money_sum_or_zero(when(has_no_lines, header_total)).alias(
                "amount_without_lines"
            ),
        )
    )


def duplicate_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders duplicated under a higher id, each with the id of its original."""
    shop = Shop(spark, source)
    return find_duplicate_orders(
        shop.orders, shop.lines, line_hash=xxhash64(*_LINE_COLUMNS)
    )


def find_duplicate_orders(
    orders: DataFrame, lines: DataFrame, line_hash: Column
) -> DataFrame:
    """Return the orders whose header and lines match those of an order with a lower id.

    Orders are grouped by header and by the sum of ``line_hash``, which ignores line order and
    avoids collecting an order's lines. Each is then compared line by line with the lowest-id order
    in its group. False positives are regrouped, so hash collisions cannot affect the result.
    """
    duplicate_headers = orders.groupBy(_HEADER_COLUMNS).count().where(col("count") > 1)
    header_matches = materialize(
        join_skewed_lookup(orders, duplicate_headers, _HEADER_COLUMNS, "left_semi")
    )
    digest = F.sum(line_hash.cast("decimal(28,0)"))
    unresolved = materialize(
        lines.join(header_matches, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), digest.alias("digest"))
        .join(header_matches, "order_id")
    )
    duplicates = []
    while True:
        candidates = materialize(_find_duplicate_candidates(unresolved))
        hash_collisions = materialize(_find_line_mismatches(candidates, lines))
        duplicates.append(candidates.join(hash_collisions, "order_id", "left_anti"))
        if hash_collisions.isEmpty():
            return union_all(duplicates).select(
                "order_id", "original_id", "line_count", "total_amount"
            )
        unresolved = candidates.join(hash_collisions, "order_id", "left_semi").drop(
            "original_id"
        )


def _find_duplicate_candidates(orders: DataFrame) -> DataFrame:
    """Return all but the lowest-id order of each group, with that id as ``original_id``."""
    group_keys = [*_HEADER_COLUMNS, "line_count", "digest"]
    originals = orders.groupBy(group_keys).agg(F.min("order_id").alias("original_id"))
    return join_skewed_lookup(orders, originals, group_keys).where(
        col("order_id") != col("original_id")
    )


def _find_line_mismatches(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``order_id`` of each candidate whose lines differ from its original's."""
    pairs = candidates.select("order_id", "original_id")
    exploded_id = explode(array(pairs.columns)).alias("order_id")
    order_ids = materialize(pairs.select(exploded_id).distinct())
    order_lines = materialize(
        lines.select("order_id", *_LINE_COLUMNS).join(order_ids, "order_id")
    )
    line_counts = order_lines.groupBy("order_id", *_LINE_COLUMNS).count()
    join_keys = ["original_id", *_LINE_COLUMNS, "count"]
    # Both orders have the same number of lines, so an anti join in one direction is enough.
    return (
        join_skewed_lookup(
            line_counts.join(pairs, "order_id"),
            line_counts.toDF(*join_keys),
            join_keys,
            "left_anti",
        )
        .select("order_id")
        .distinct()
    )
