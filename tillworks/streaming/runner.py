"""Helpers for opening streaming sources and running queries with a ``foreachBatch`` sink."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillworks.errors import SourceError
from tillworks.sources.shop import Shop
from tillworks.storage import files
from tillworks.storage.scratch import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file-based streaming job.

    Without an ``interval``, the job processes all available files and returns. With one, such as
    ``"1 minute"``, it polls for new files until its query is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader that, unlike Spark's default, does not skip old files."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self.files_per_batch)


AVAILABLE_NOW = Pace()


def open_stream(
    spark: SparkSession, shop: Shop, name: str, output_dir: str, config: Pace
) -> DataFrame:
    """Open a shop table as a streaming source for the job that writes to ``output_dir``.

    For a warehouse source, each run reads the rows appended since the previous run. Raises
    ``SourceError`` if the table has been overwritten, since its rows would be double-counted.
    """
    if source_dirs := shop.stored_folders(name):
        if config.interval:
            raise SourceError(
                "a stream cannot wait for a warehouse; run it again after each change"
            )
        marker_file = f"_sources/{name}"
        if not files.find(spark, output_dir, marker_file):
            files.create_text(spark, f"{output_dir}/{marker_file}", source_dirs[0])
        if files.read_text(spark, f"{output_dir}/{marker_file}") != source_dirs[0]:
            raise SourceError(
                f"{name} has been replaced; stream it to a new target, not {output_dir}"
            )
    return shop.stream(name, config.reader(spark))


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    config: Pace,
) -> None:
    """Run the stream in update mode, passing each micro-batch and its ID to ``process_batch``."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
