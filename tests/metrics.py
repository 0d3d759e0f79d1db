"""Helpers for collecting Spark SQL metrics from a job's executed plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def collect_operator_metrics(
    job: Callable[[], DataFrame], operator: str, metric: str
) -> list[int]:
    """Return ``metric`` for each ``operator`` in the plans of the job's result and its writes."""
    original_write = DataFrameWriter.parquet
    values = []

    def record_metrics(df: DataFrame) -> None:
        df.toArrow()
        nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
        matching_nodes = (node for node in nodes if node.nodeName() == operator)
        values.extend(node.metrics().apply(metric).value() for node in matching_nodes)

    def record_metrics_and_write(writer: DataFrameWriter, path: str) -> None:
        record_metrics(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_metrics_and_write):
        record_metrics(job())
    return values


def get_scan_row_counts(job: Callable[[], DataFrame]) -> list[int]:
    """Return the number of rows read by each of the job's Parquet scans."""
    return collect_operator_metrics(job, "Scan parquet ", "numOutputRows")


def _walk_plan(plan) -> Iterator:
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
