"""Access to the input tables of a job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillworks.errors import SourceError
from tillworks.schema import RAW_SCHEMAS, TABLES
from tillworks.session import apply_job_settings
from tillworks.sources.csv_files import read_export_folder
from tillworks.storage import files
from tillworks.storage.warehouse import Warehouse

Source = str | Mapping[str, DataFrame]


class Shop:
    """Reader for the shop's tables and raw inputs. ``source`` is one of:

    * A data directory that stores each warehouse table as ``shop_<name>.parquet`` and each raw
      input as ``<name>.parquet``, either a file or a directory. If present, an ``exports``
      directory of CSV files is read in place of ``export_lines``.
    * The root of a ``Warehouse``, so that any report can run on the output of a load.
    * A mapping of table names to DataFrames, for external or pre-filtered tables.

    ``table`` preserves the stored column names. The properties prefix ID and name columns with
    their entity (``order_id``, ``product_name``), so they can be joined without renaming.
    """

    def __init__(self, spark: SparkSession, source: Source):
        apply_job_settings(spark)
        self._spark = spark
        self._source = source
        self._warehouse = (
            None if isinstance(source, Mapping) else Warehouse(spark, str(source))
        )

    def table(self, name: str, hidden: str | None = None) -> DataFrame:
        """Read a warehouse table or raw input with its stored column names.

        ``hidden`` is a DDL schema of extra columns that a warehouse may store. They are null for
        other sources.
        """
        if self.stored_folders(name):
            return self._warehouse.read(name, hidden)
        if hidden:
            hidden_schema = StructType.fromDDL(hidden)
            null_columns = {
                field.name: lit(None).cast(field.dataType) for field in hidden_schema
            }
            return self.table(name).withColumns(null_columns)
        if self._warehouse is None:
            return self._source[name]
        if name == "export_lines" and self._has_export_files():
            return read_export_folder(self._spark, f"{self._source}/exports")
        file_name, schema = _get_file_and_schema(name)
        return self._spark.read.schema(schema).parquet(f"{self._source}/{file_name}")

    def kept_in(
        self, target: Warehouse, name: str, hidden: str | None = None
    ) -> DataFrame:
        """Read a table from ``target``, falling back to the source to avoid an initial copy."""
        return target.read(name, hidden) if name in target else self.table(name, hidden)

    def newest_export_lines(self) -> DataFrame:
        """Return lines that include the latest export, skipping the CSV files of older exports."""
        if self._has_export_files():
            return read_export_folder(
                self._spark, f"{self._source}/exports", newest_only=True
            )
        return self.table("export_lines")

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Read a table as a stream. A caller-supplied DataFrame must already be streaming.

        For a warehouse source, the stream covers only the files published when it was opened.
        """
        if self._warehouse is None:
            return self._source[name]
        file_name, schema = _get_file_and_schema(name)
        if version := self._warehouse.version(name):
            return reader.schema(schema).parquet(self._warehouse.pattern(version))
        if not files.find(self._spark, str(self._source), file_name):
            raise SourceError(f"{self._source} has no table {name} to stream")
        # A streaming source path must be a directory, but a glob can also match a single file.
        return reader.schema(schema).parquet(
            f"{files.escape_glob(str(self._source))}/{{{file_name}}}"
        )

    def stored_folders(self, name: str) -> tuple[str, ...]:
        """Return a table's warehouse directories, oldest first, or an empty tuple if it has none."""
        version = self._warehouse and self._warehouse.version(name)
        return version.folders if version else ()

    def given(self, name: str) -> DataFrame | None:
        """Return the DataFrame for ``name`` if the source is a mapping that contains it."""
        return self._source.get(name) if self._warehouse is None else None

    def warehouse_tables(self) -> dict[str, DataFrame]:
        """Return all eight warehouse tables by name, with their stored column names."""
        return {name: self.table(name) for name in TABLES}

    @property
    def users(self) -> DataFrame:
        return self.table("users").withColumnRenamed("id", "user_id")

    @property
    def categories(self) -> DataFrame:
        renames = {"id": "category_id", "name": "category_name"}
        return self.table("categories").withColumnsRenamed(renames)

    @property
    def products(self) -> DataFrame:
        renames = {"id": "product_id", "name": "product_name"}
        return self.table("products").withColumnsRenamed(renames)

    @property
    def details(self) -> DataFrame:
        return self.table("product_details")

    @property
    def orders(self) -> DataFrame:
        return self.table("orders").withColumnRenamed("id", "order_id")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_items").withColumnRenamed("id", "line_id")

    def _has_export_files(self) -> bool:
        return bool(
            self._warehouse and files.find(self._spark, str(self._source), "exports")
        )


def _get_file_and_schema(name: str) -> tuple[str, StructType | str]:
    if name in TABLES:
        return f"shop_{name}.parquet", TABLES[name].schema
    return f"{name}.parquet", RAW_SCHEMAS[name]
