"""Publishing of model predictions together with their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_with_metrics(
    table_name: str,
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    target_dir: str | None,
) -> DataFrame:
    """Write ``predictions`` to ``table_name`` and return the published table.

    ``compute_metrics`` aggregates the predictions into one or two rows of metrics, which are logged
    and published to ``<table_name>_quality`` in the same step.
    """
    warehouse = Warehouse(predictions.sparkSession, target_dir)
    predictions_version = warehouse.stage(table_name, predictions)
    metrics_version = warehouse.stage(
        f"{table_name}_quality",
        compute_metrics(warehouse.read_version(predictions_version)),
    )
    warehouse.publish(
        {table_name: predictions_version, f"{table_name}_quality": metrics_version}
    )
    for row in warehouse.read_version(metrics_version).collect():
        log.info("quality of %s: %s", table_name, row.asDict())
    return warehouse.read(table_name)
