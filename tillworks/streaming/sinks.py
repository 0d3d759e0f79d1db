"""Parquet tables with exactly-once micro-batch writes whose cost does not scale with table age.

After a restart, Spark replays the in-flight micro-batch. Each write attempt therefore goes to its
own directory, and a commit marker points to the first attempt that completed.

Every eighth micro-batch also compacts the last eight directories into a sorted one, every 64th
compacts the last eight of those, and so on. As a result, readers need only a few directories and
can resolve them without listing, each row is rewritten only a few times, and key lookups skip
Parquet pages that cannot contain their keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillworks.errors import SourceError
from tillworks.operators.frames import near, small_frame
from tillworks.operators.merge import latest_per_key
from tillworks.storage import files

_METADATA_FILE = "_table.json"
_ROWS_PER_PAGE = 1000


class BatchLog:
    """An append-only table of micro-batches. Compacted directories are sorted by ``sort_by``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        sort_by: Sequence[str] = (),
        merge_every: int = 8,
    ):
        self._spark = spark
        self._folder = folder
        self._columns = _as_ddl(schema)
        self._sort_by = list(sort_by)
        self._merge_every = merge_every
        self._marked: dict[range, str] = {}
        if not files.find(spark, folder, _METADATA_FILE):
            files.create_text(
                spark, f"{folder}/{_METADATA_FILE}", json.dumps(self._description())
            )
        elif _read_table_metadata(spark, folder) != self._description():
            raise SourceError(
                f"{folder} holds a table of another layout; choose a new target"
            )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append one micro-batch and compact if due. Every batch must be added, in order."""
        stop, size = batch_id + 1, 1
        self._store(df, range(batch_id, stop))
        while stop % (size * self._merge_every) == 0:
            batch_range = range(stop - size * self._merge_every, stop)
            compacted_df = self._merged(
                self._read(
                    [range(start, start + size) for start in batch_range[::size]]
                )
            )
            self._store(
                compacted_df.orderBy(self._sort_by) if self._sort_by else compacted_df,
                batch_range,
            )
            size = len(batch_range)

    def added_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given micro-batch."""
        return self._read([range(batch_id, batch_id + 1)])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the table snapshot after micro-batch ``as_of`` (default: the latest)."""
        return self._read(self._spans(as_of))

    def _description(self) -> dict:
        return {"schema": self._columns, "merge_every": self._merge_every}

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _spans(self, as_of: int | None) -> list[range]:
        """Return the fewest committed ranges covering batches through ``as_of``, newest first."""
        stop = self._n_stored() if as_of is None else as_of + 1
        batch_ranges, size = [], 1
        while stop > 0:
            while stop % (size * self._merge_every) == 0:
                size *= self._merge_every
            batch_ranges.append(range(stop - size, stop))
            stop -= size
        return batch_ranges

    def _n_stored(self) -> int:
        """Count the micro-batches that are committed, along with any compactions they triggered."""
        paths = files.find(self._spark, self._folder, "_marks/*.done")
        markers = {PurePosixPath(path).name for path in paths}
        stop = max(
            (int(marker.split("-")[1].removesuffix(".done")) for marker in markers),
            default=0,
        )
        return (
            stop
            if {
                _commit_marker_name(batch_range)
                for batch_range in self._spans(stop - 1)
            }
            <= markers
            else stop - 1
        )

    def _store(self, df: DataFrame, batch_range: range) -> None:
        attempt_dir = files.unique_name(
            f"batches-{batch_range.start}-{batch_range.stop}"
        )
        writer = df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(f"{self._folder}/{attempt_dir}")
        if not files.find(
            self._spark, self._folder, f"_marks/{_commit_marker_name(batch_range)}"
        ):
            files.create_text(
                self._spark,
                f"{self._folder}/_marks/{_commit_marker_name(batch_range)}",
                attempt_dir,
            )

    def _read(self, batch_ranges: Sequence[range]) -> DataFrame:
        if not batch_ranges:
            return small_frame(self._spark, [], self._columns)
        for batch_range in set(batch_ranges) - self._marked.keys():
            attempt_dir = files.read_text(
                self._spark, f"{self._folder}/_marks/{_commit_marker_name(batch_range)}"
            )
            self._marked[batch_range] = files.escape_glob(
                f"{self._folder}/{attempt_dir}"
            )
        return self._spark.read.schema(self._columns).parquet(
            *map(self._marked.get, batch_ranges)
        )


class KeyedTable(BatchLog):
    """A table with one current row per key. Each micro-batch writes only upserts and deletes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        merge_every: int = 8,
    ):
        self._key = list(key)
        self._visible = _as_ddl(schema)
        changelog_schema = f"{self._visible}, _withdrawn boolean, _batch_id bigint"
        super().__init__(spark, folder, changelog_schema, key, merge_every)

    def update(
        self, df: DataFrame, batch_id: int, withdraw: Column | bool = False
    ) -> None:
        """Upsert ``df`` (one row per key), deleting the keys for which ``withdraw`` is true."""
        metadata_columns = {
            "_withdrawn": lit(withdraw),
            "_batch_id": lit(batch_id).cast("bigint"),
        }
        self.add(df.withColumns(metadata_columns), batch_id)

    def revise(self, stored: DataFrame, wanted: DataFrame, batch_id: int) -> None:
        """Replace the ``stored`` subset of the table with ``wanted``, writing only the diff."""
        value_struct = struct(
            *(column for column in stored.columns if column not in self._key)
        )
        diff_df = (
            stored.select(*self._key, value_struct.alias("_stored"))
            .join(
                wanted.select(*self._key, value_struct.alias("_wanted")),
                self._key,
                "full",
            )
            .where(~col("_stored").eqNullSafe(col("_wanted")))
            .select(
                *self._key, "_wanted.*", col("_wanted").isNull().alias("_withdrawn")
            )
        )
        self.update(diff_df, batch_id, withdraw=col("_withdrawn"))

    def added_in(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given micro-batch."""
        return _drop_tombstones(super().added_in(batch_id))

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Look up the rows matching ``keys_df`` as they were before the given micro-batch.

        ``keys_df`` must be materialized and may contain just a prefix of the table's key columns.
        """
        changelog_df = super().read(batch_id - 1)
        if batch_id == 0:
            return _drop_tombstones(changelog_df)
        join_keys = [column for column in self._key if column in keys_df.columns]
        matched_df = near(changelog_df, keys_df, *join_keys).join(
            keys_df, join_keys, "left_semi"
        )
        return _drop_tombstones(self._merged(matched_df))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the table snapshot after micro-batch ``as_of`` (default: the latest)."""
        batch_ranges = self._spans(as_of)
        base_df = self._read(batch_ranges[-1:])
        if len(batch_ranges) < 2:
            return _drop_tombstones(base_df)
        updates_df = self._read(batch_ranges[:-1])
        snapshot_df = base_df.join(updates_df, self._key, "left_anti").unionByName(
            self._merged(updates_df)
        )
        return _drop_tombstones(snapshot_df.select(base_df.columns))

    def _description(self) -> dict:
        return super()._description() | {"schema": self._visible, "key": self._key}

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, ["_batch_id"])


def read_stream_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of a streaming job's table. Safe while the job is running."""
    metadata = _read_table_metadata(spark, folder)
    table_cls = KeyedTable if "key" in metadata else BatchLog
    return table_cls(spark, folder, **metadata).read()


def _read_table_metadata(spark: SparkSession, folder: str) -> dict:
    return json.loads(files.read_text(spark, f"{folder}/{_METADATA_FILE}"))


def _commit_marker_name(batch_range: range) -> str:
    return f"{batch_range.start}-{batch_range.stop}.done"


def _drop_tombstones(changelog_df: DataFrame) -> DataFrame:
    return changelog_df.where(~col("_withdrawn")).drop("_withdrawn", "_batch_id")


def _as_ddl(schema: StructType | str) -> str:
    return schema if isinstance(schema, str) else schema.toNullable().toDDL()
