"""A directory of versioned Parquet tables, updated with the write-audit-publish pattern.

New data is staged in a new directory, where it can be validated. A small release manifest then
records the directories of each table. As a result, multi-table commits are atomic, a job can read
the table it is overwriting, and a job that fails midway leaves the published tables unchanged.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tillworks.errors import SourceError
from tillworks.schema import TABLES, Table
from tillworks.session import map_concurrently
from tillworks.storage import files
from tillworks.storage.scratch import output_folder


@dataclass(frozen=True)
class Version:
    """A table snapshot: its directories, relative to the warehouse root, and its visible schema."""

    folders: tuple[str, ...]
    schema: StructType

    def showing(self, columns: Sequence[str]) -> Version:
        """Project the same files onto ``columns``, hiding the writer's internal columns."""
        return Version(
            self.folders, StructType([self.schema[column] for column in columns])
        )


class Warehouse:
    """Versioned tables stored under ``root``, which defaults to a new directory on shared storage.

    Supports a single writer at a time and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_folder(spark, root).rstrip("/")
        self.database: str | None = None
        self._release_no = 0
        self._versions: dict[str, Version] = {}
        if manifest_paths := files.find(spark, self.root, "_releases/*.json"):
            self._open_release(manifest_paths[-1])

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse or raise ``SourceError``. Opening and reading never write."""
        warehouse = cls(spark, root)
        if not warehouse._versions:
            raise SourceError(f"{root} holds no warehouse")
        return warehouse

    def __contains__(self, name: str) -> bool:
        return name in self._versions

    def __iter__(self) -> Iterator[str]:
        return iter(self._versions)

    def version(self, name: str) -> Version | None:
        """Return the published version of a table, or ``None`` if there is none."""
        return self._versions.get(name)

    def read(self, name: str, hidden: str | None = None) -> DataFrame:
        """Read the published snapshot of a table; later writes do not affect the result.

        ``hidden`` is a DDL schema of extra columns, which are null for rows written without them.
        """
        version = self._versions[name]
        if hidden:
            schema = StructType([*version.schema, *StructType.fromDDL(hidden)])
            version = Version(version.folders, schema)
        return self.read_version(version)

    def read_version(self, version: Version) -> DataFrame:
        """Read a staged or published version."""
        return self.spark.read.schema(version.schema).parquet(self.pattern(version))

    def pattern(self, version: Version) -> str:
        """Return the glob pattern that matches the directories of a version."""
        return _version_glob(self.root, version)

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write a new version of a table without publishing it."""
        version_dir = f"{name}/{files.unique_name('version')}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{version_dir}")
        return Version((version_dir,), df.schema)

    def stage_empty(self, name: str, schema: StructType) -> Version:
        """Stage an empty version of a table."""
        return self._in_folder(f"{name}/{files.unique_name('version')}", schema)

    def stage_append(
        self, name: str, df: DataFrame, hidden: Sequence[str] = ()
    ) -> Version:
        """Stage a version that appends ``df`` to any published rows, matching columns by name.

        Only the new rows are written, including their ``hidden`` columns.
        """
        if name not in self:
            visible_columns = [column for column in df.columns if column not in hidden]
            return self.stage(name, df).showing(visible_columns)
        published = self._versions[name]
        cast_columns = [
            col(field.name).cast(field.dataType) for field in published.schema
        ]
        staged = self.stage(name, df.select(*cast_columns, *hidden))
        return Version(published.folders + staged.folders, published.schema)

    def partition(self, version: Version, column: str, value: int | str) -> Version:
        """Return a top-level partition of a staged version as its own version, without copying."""
        [version_dir] = version.folders
        data_schema = StructType(
            [field for field in version.schema if field.name != column]
        )
        return self._in_folder(f"{version_dir}/{column}={value}", data_schema)

    def publish(self, versions: Mapping[str, Version]) -> None:
        """Atomically publish the given table versions in a single release."""
        published = {**self._versions, **versions}
        manifest = {
            "database": self.database,
            "tables": {
                name: {"folders": version.folders, "schema": version.schema.jsonValue()}
                for name, version in published.items()
            },
        }
        manifest_path = f"{self.root}/_releases/{self._release_no + 1:010d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(manifest))
        self._release_no += 1
        self._versions = published
        self._update_catalog(versions)

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the given tables, staging them concurrently and publishing them atomically."""

        def stage_table(name: str) -> Version:
            return self.stage(name, tables[name], partition_by)

        self.publish(map_concurrently(self.spark, stage_table, tables))

    def rewrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one of the shop's tables and return ``rows`` as they were stored.

        Columns beyond the table's own, such as what a merge did to each row, are returned but
        hidden from the table's readers.
        """
        version = self.stage(table.name, df)
        self.publish({table.name: version.showing(table.columns)})
        return self.read_version(version)

    def ensure(self, *tables: Table) -> None:
        """Create each of the given tables as an empty table if it does not exist."""
        if missing := {
            table.name: table.schema for table in tables if table.name not in self
        }:
            self.publish(
                {name: self.stage_empty(name, missing[name]) for name in missing}
            )

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the given tables, skipping any that already exist."""
        if missing := {name: df for name, df in tables.items() if name not in self}:
            self.replace(missing)

    def append(self, name: str, df: DataFrame, hidden: Sequence[str] = ()) -> int:
        """Atomically append ``df`` to an unpartitioned table and return the appended row count.

        No constraints are checked. Use ``plans.upkeep.inserts`` to enforce shop table constraints.
        """
        metrics = Observation()
        version = self.stage_append(
            name, df.observe(metrics, count("*").alias("rows")), hidden
        )
        if metrics.get["rows"] or name not in self:
            self.publish({name: version})
        return metrics.get["rows"]

    def create_tables(self, database: str | None = None) -> None:
        """Create the catalog database and the shop's eight typed tables if they do not exist.

        Every subsequent release can also be queried in SQL as ``<database>.<table>``. The default
        name is derived from the root, so two warehouses never share a database by accident. If
        everything exists, this only registers the tables in the session and writes no release.
        """
        default_db = f"shop_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        previous_db, self.database = (
            self.database,
            database or self.database or default_db,
        )
        self._update_catalog(self)
        missing = [table for name, table in TABLES.items() if name not in self]
        if missing or self.database != previous_db:
            self.publish(
                {
                    table.name: self.stage_empty(table.name, table.schema)
                    for table in missing
                }
            )

    def superseded_folders(self) -> list[str]:
        """List directories that no published table references, for a retention policy to delete."""
        active_dirs = (
            path for version in self._versions.values() for path in version.folders
        )
        referenced = {PurePosixPath(path).parts[:2] for path in active_dirs}
        version_dirs = files.find(self.spark, self.root, "*/version-*")
        return [
            path
            for path in version_dirs
            if PurePosixPath(path).parts[-2:] not in referenced
        ]

    def _in_folder(self, version_dir: str, schema: StructType) -> Version:
        files.make_folder(self.spark, f"{self.root}/{version_dir}")
        return Version((version_dir,), schema)

    def _open_release(self, manifest_path: str) -> None:
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        self.database = manifest["database"]
        self._release_no = int(PurePosixPath(manifest_path).stem)
        for name, entry in manifest["tables"].items():
            # Legacy manifests predate multi-directory tables and use a single "folder" key.
            data_dirs = entry.get("folders") or [entry["folder"]]
            self._versions[name] = Version(
                tuple(data_dirs), StructType.fromJson(entry["schema"])
            )

    def _update_catalog(self, table_names: Iterable[str]) -> None:
        """Point the catalog entries of the given shop tables to their current locations."""
        tables = [TABLES[name] for name in table_names if name in TABLES]
        if not self.database or not tables:
            return
        root = files.qualify(self.spark, self.root)
        database = "`" + self.database.replace("`", "``") + "`"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(f'{root}/_catalog')}"
        )
        for table in tables:
            name = f"{database}.{table.name}"
            location = _location_clause(_version_glob(root, self._versions[table.name]))
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET {location}")
            else:
                columns_ddl = table.schema.toDDL()
                self.spark.sql(
                    f"CREATE TABLE {name} ({columns_ddl}) USING parquet {location}"
                )


def _version_glob(root: str, version: Version) -> str:
    dirs = ",".join(version.folders)
    return f"{files.escape_glob(root)}/" + (
        f"{{{dirs}}}" if len(version.folders) > 1 else dirs
    )


def _location_clause(path: str) -> str:
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
