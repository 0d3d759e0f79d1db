"""Exact quantile scoring in which tied values always get the same score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, lit, when

from tillworks.operators.ordered import SumBefore, range_partition_rows


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add a score from 1 to ``num_buckets`` per metric, by the fraction of rows with a lower value.

    Only distinct values are ranked, to find the lower bound of each bucket. The rows are then
    scored against those few thresholds, without a sort or a join.
    """
    histogram = (
        df.select([metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )
    ranked = range_partition_rows(histogram, ["value"], ["merit"]).with_columns(
        lower=SumBefore(col("count"))
    )
    row_count = df.count()
    lower_bounds = [
        F.min(when(col("lower") * num_buckets >= bucket * row_count, col("value")))
        for bucket in range(1, num_buckets)
    ]
    thresholds = dict(
        ranked.rows.groupBy("merit").agg(array_compact(array(lower_bounds))).collect()
    )
    return df.withColumns(
        {
            name: _quantile_score(metric, thresholds.get(name, ()))
            for name, metric in metrics.items()
        }
    )


def _quantile_score(metric: Column, lower_bounds: Sequence) -> Column:
    return sum(((metric >= bound).cast("int") for bound in lower_bounds), lit(1))
