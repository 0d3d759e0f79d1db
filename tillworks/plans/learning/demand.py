"""Per-product demand forecasting over a four-week horizon.

A single regression for the whole catalog learns weights for recent, quarterly and yearly sales
rates. It is trained on every period between each product's first sale and the cutoff, because
most products have too few sales to fit a separate model.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
)

from tillworks.functions.dates import with_order_age
from tillworks.plans.learning.publishing import publish_with_metrics
from tillworks.sources.shop import Shop, Source
from tillworks.storage.scratch import materialize, releasing_scratch

# Periods are one forecast horizon long and numbered backwards in time; period 0 is held out.
_RATE_PERIODS = {"recent": 1, "quarterly": 3, "yearly": 13}


@releasing_scratch
def demand_forecast(
    spark: SparkSession,
    source: Source,
    target_dir: str | None = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast demand for the last ``horizon_days`` days from earlier sales and flag stockout risk.

    The ``demand_forecast_quality`` table compares the forecast's total absolute error with a naive
    baseline that repeats the previous period.
    """
    shop = Shop(spark, source)
    history = materialize(
        shop.lines.where(col("quantity") > 0)
        .join(with_order_age(shop.orders), "order_id")
        .groupBy("product_id", floor(col("age") / horizon_days).alias("period"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("product_id")
        .agg(
            F.max("period").alias("first_period"),
            # One entry per period, so the map size is bounded by the date range.
            map_from_entries(collect_list(struct("period", "units"))).alias("sales"),
        )
        .where(col("first_period") > 0)
        .join(shop.products.select("product_id"), "product_id")
    ).withColumn("held_out", _build_example(lit(0)))
    periods = history.withColumn("period", explode(sequence(lit(1), "first_period")))
    examples = periods.where("period < first_period").select(
        _build_example(col("period")).alias("one")
    )
    weights = _fit_blend_weights(examples.select("one.*"))
    weighted_sum = sum(
        col(f"held_out.{rate}") * weight for rate, weight in weights.items()
    )
    forecast = greatest(weighted_sum, lit(0.0))
    forecasts = history.join(shop.details, "product_id", "left").select(
        "product_id",
        col("held_out.units").alias("actual_units"),
        forecast.alias("forecast_units"),
        "stock",
        (forecast > col("stock")).alias("at_risk"),
        col("held_out.recent").alias("repeat_units"),
    )
    published = publish_with_metrics(
        "demand_forecast", forecasts, _compute_forecast_errors, target_dir
    )
    return published.drop("repeat_units")


def _build_example(period: Column) -> Column:
    """Build a struct of the label (units in ``period``) and moving averages of earlier periods."""

    def lagged_units(lag: int) -> Column:
        return coalesce(col("sales")[period + lag], lit(0))

    rates = [
        (sum(map(lagged_units, range(1, window_size + 1))) / window_size).alias(name)
        for name, window_size in _RATE_PERIODS.items()
    ]
    return struct(period.alias("period"), lagged_units(0).alias("units"), *rates)


def _fit_blend_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a weight per sales rate, falling back to the recent rate if there is no training data."""
    if examples.isEmpty():
        return {"recent": 1.0}
    feature_columns = list(_RATE_PERIODS)
    # Variance grows with volume, so the best seller would dominate an unweighted fit.
    # Older periods are also downweighted to avoid extrapolating the shop's early growth.
    weighted = examples.withColumn(
        "weight", 1 / (1 + col("yearly")) / col("period") ** 2
    )
    regression = LinearRegression(
        labelCol="units", weightCol="weight", fitIntercept=False
    )
    assembler = VectorAssembler(inputCols=feature_columns, outputCol="features")
    model = regression.fit(assembler.transform(weighted))
    # Round so that the forecast does not depend on task completion order.
    return dict(
        zip(
            feature_columns, model.coefficients.toArray().round(6).tolist(), strict=True
        )
    )


def _compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    return forecasts.agg(
        count("*").alias("products"),
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(col("repeat_units") - col("actual_units"))).alias("repeat_error"),
    )
