"""Order count, revenue and average order value per period, computed in full or incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from tillworks.functions.money import money_sum, rounded_mean


def sales_totals(orders: DataFrame, period: Column) -> DataFrame:
    """Return ``order_count``, ``revenue`` and ``mean_ticket`` for each period with orders."""
    return _aggregate_deltas(_compute_deltas(orders, period, sign=1))


def adjust_totals(
    totals: DataFrame, period: Column, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Return updated ``sales_totals`` for only the periods with added or removed orders.

    A period with no remaining orders has a count of 0 and a null mean.
    """
    deltas = _aggregate_deltas(
        _compute_deltas(added, period, sign=1).unionByName(
            _compute_deltas(removed, period, sign=-1)
        )
    )
    period_col = deltas.columns[0]
    previous_totals = totals.select(
        period_col, struct("order_count", "revenue").alias("before")
    )
    adjusted = deltas.join(previous_totals, period_col, "left").select(
        period_col,
        (col("order_count") + zeroifnull("before.order_count")).alias("order_count"),
        (col("revenue") + zeroifnull("before.revenue")).alias("revenue"),
    )
    return _with_mean_ticket(adjusted)


def _compute_deltas(orders: DataFrame, period: Column, sign: int) -> DataFrame:
    amount = col("total_amount") if sign > 0 else -col("total_amount")
    return orders.select(
        period, lit(sign).alias("order_count"), amount.alias("revenue")
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(deltas.columns[0]).agg(
        F.sum("order_count").alias("order_count"), money_sum("revenue").alias("revenue")
    )
    return _with_mean_ticket(totals)


def _with_mean_ticket(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "mean_ticket", rounded_mean(col("revenue"), col("order_count"))
    )
