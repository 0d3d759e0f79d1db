"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from tillworks.schema import MONEY_SUM, ORDER_TOTAL


def line_revenue() -> Column:
    """Compute an order line's revenue at the price paid; negative for returned items."""
    return col("quantity") * col("unit_price")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_SUM)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return coalesce(money_sum(amount), lit(0).cast(MONEY_SUM))


def rounded_mean(
    total: Column, count: Column, result_type: DecimalType = ORDER_TOTAL
) -> Column:
    """Round ``total / count`` once to two decimals, half away from zero; null if ``count`` is 0.

    Spark's decimal division and ``avg`` round to six places, which would turn a mean of 0.0049997
    into 0.005000 and then 0.01. Integer division avoids this double rounding.
    """
    cents = call_function("div", F.abs(total) * 200 + count, when(count > 0, count * 2))
    signed_cents = when(total < 0, -cents).otherwise(cents)
    return (signed_cents.cast(DecimalType(20, 0)) / 100).cast(result_type)
