"""Round-trip a warehouse through CSV files and verify that the data is unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.controls import count_differing_rows, verify_tables
from tillworks.operators.frames import small_frame
from tillworks.schema import CSV_TABLES, Table
from tillworks.session import map_concurrently
from tillworks.sources.csv_files import read_unloaded_table, unload_table
from tillworks.sources.shop import Shop, Source
from tillworks.storage import files
from tillworks.storage.warehouse import Version, Warehouse


def warehouse_csv_roundtrip(
    spark: SparkSession, source: Source, target_dir: str | None = None
) -> DataFrame:
    """Unload the seven exported tables to CSV, load those files into a new warehouse and compare.

    The files are kept in a new ``unload-*`` directory under the target, one subdirectory per
    table. Returns each reloaded table's row count and control total, and the number of rows
    found only in the source or only in the copy.
    """
    shop = Shop(spark, source)
    warehouse = Warehouse(spark, target_dir)
    csv_dir = f"{warehouse.root}/{files.unique_name('unload')}"

    def roundtrip_table(table: Table) -> Version:
        table_dir = f"{csv_dir}/{table.name}"
        unload_table(shop.table(table.name), table_dir)
        return warehouse.stage(table.name, read_unloaded_table(spark, table_dir, table))

    staged = map_concurrently(spark, roundtrip_table, CSV_TABLES)
    warehouse.publish({table.name: version for table, version in staged.items()})

    reloaded = {table.name: warehouse.read(table.name) for table in CSV_TABLES}
    diff_counts = map_concurrently(
        spark,
        lambda name: count_differing_rows(shop.table(name), reloaded[name]),
        reloaded,
    )
    diff_report = small_frame(
        spark, diff_counts.items(), "table_name string, differing_rows bigint"
    )
    return (
        verify_tables(reloaded)
        .join(diff_report, "table_name")
        .select("table_name", "row_count", "differing_rows", "control_total")
    )
