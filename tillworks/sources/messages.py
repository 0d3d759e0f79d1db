"""Incoming order and account messages, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tillworks.operators.merge import latest_per_key
from tillworks.schema import SENT_ORDER


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message. Redelivered messages are identical in every column."""
    return messages.distinct()


def get_latest_order_versions(messages: DataFrame) -> DataFrame:
    """Return the most recently sent version of each order, skipping messages with null values."""
    return latest_per_key(messages.dropna(), ["id"], SENT_ORDER)


def filter_newer_versions(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return ``incoming`` orders that have no ``applied`` version or were sent after it."""
    sort_key = struct(*SENT_ORDER)
    applied_versions = applied.select(
        col("id").alias("_applied_id"), sort_key.alias("_applied_sent")
    )
    is_stale = (col("id") == col("_applied_id")) & (sort_key <= col("_applied_sent"))
    return incoming.join(applied_versions, is_stale, "left_anti")
