"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, regr_slope, var_pop, when

from tillworks.sources.shop import Shop, Source

_MIN_VARIANCE = 1e-12
_ZERO_TOLERANCE = 1e-9


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of log(quantity) on log(price paid / list price) per category.

    The slope is the elasticity: the percent change in quantity for a 1% price increase. It is null
    for categories with no price variation. The fit needs only a few aggregates per category.
    """
    shop = Shop(spark, source)
    log_price_ratio = log(col("unit_price").cast("double") / col("price"))
    slope = when(var_pop("x") >= _MIN_VARIANCE, regr_slope("y", "x"))
    return (
        shop.lines.where((col("quantity") > 0) & (col("unit_price") > 0))
        .join(shop.products.where(col("price") > 0), "product_id")
        .select("category_id", log_price_ratio.alias("x"), log("quantity").alias("y"))
        .groupBy("category_id")
        .agg(
            count("*").alias("line_count"),
            _snap_to_zero(slope).alias("elasticity"),
            _snap_to_zero(avg("y") - slope * avg("x")).alias("intercept"),
        )
        .join(shop.categories.select("category_id"), "category_id")
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)
