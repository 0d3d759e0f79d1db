"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, trunc


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of its month."""
    return trunc("order_date", "month").alias("order_month")


def with_order_age(orders: DataFrame) -> DataFrame:
    """Add ``age``, the number of days from each order's date to the latest date in ``orders``."""
    latest_date = orders.agg(F.max("order_date")).scalar()
    return orders.withColumn("age", datediff(latest_date, "order_date"))
