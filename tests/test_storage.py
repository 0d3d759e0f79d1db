"""Test warehouse commit semantics and scratch table storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support import sorted_rows
from tillworks.schema import CATEGORIES, TABLES
from tillworks.storage.scratch import (
    materialize,
    materialized,
    scratch_scope,
    shared_folder,
)
from tillworks.storage.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the shop's tables"))


def categories(spark, first_id, last_id):
    return spark.range(first_id, last_id + 1).selectExpr(
        "id", "'s' || id AS slug", "'n' AS name"
    )


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.replace({"one": spark.range(1), "two": spark.range(2)})
    failing_df = spark.range(5).selectExpr(
        "if(id = 4, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace({"one": spark.range(9), "two": failing_df})
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.read("one").count(), reopened.read("two").count()) == (1, 2)
    assert len(reopened.superseded_folders()) == 2


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    warehouse.replace({"numbers": spark.range(2)})
    snapshot_df = warehouse.read("numbers")
    warehouse.replace({"numbers": snapshot_df.selectExpr("id + 10 AS id")})
    assert sorted_rows(warehouse.read("numbers")) == [(10,), (11,)]
    assert sorted_rows(snapshot_df) == [(0,), (1,)]


def test_stale_writer_cannot_overwrite_newer_commit(spark, warehouse):
    stale_writer = Warehouse(spark, warehouse.root)
    warehouse.replace({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.replace({"numbers": spark.range(2)})
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 1


def test_append_resolves_columns_by_name_and_returns_row_count(spark, warehouse):
    warehouse.ensure(CATEGORIES)
    batches = [
        categories(spark, 1, 2),
        categories(spark, 3, 3).select("name", "slug", "id"),
    ]
    batches.append(categories(spark, 1, 0))
    assert [warehouse.append("categories", batch_df) for batch_df in batches] == [
        2,
        1,
        0,
    ]
    assert sorted_rows(warehouse.read("categories")) == sorted_rows(
        categories(spark, 1, 3)
    )


def test_append_is_atomic(spark, warehouse, monkeypatch):
    warehouse.append("categories", categories(spark, 1, 2))
    old_snapshot = Warehouse(spark, warehouse.root)
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Warehouse, "publish", lambda *_: 1 / 0)
        warehouse.append("categories", categories(spark, 3, 9))
    warehouse.append("categories", categories(spark, 3, 5))
    assert Warehouse(spark, warehouse.root).read("categories").count() == 5
    assert old_snapshot.read("categories").count() == 2
    assert len(warehouse.superseded_folders()) == 1


def test_reregistering_tables_does_not_cause_write_conflict(spark, warehouse):
    warehouse.create_tables()
    Warehouse(spark, warehouse.root).create_tables()
    assert warehouse.append("categories", categories(spark, 1, 2)) == 2


def test_catalog_tables_match_schemas_and_reflect_writes(spark, warehouse):
    warehouse.create_tables()
    for name, table in TABLES.items():
        assert spark.table(f"{warehouse.database}.{name}").schema == table.schema

    def count_by_sql():
        return spark.sql(
            f"SELECT count(*) FROM {warehouse.database}.categories"
        ).first()[0]

    assert count_by_sql() == 0
    warehouse.replace({"categories": categories(spark, 1, 2)})
    assert count_by_sql() == 2
    warehouse.append("categories", categories(spark, 3, 3))
    assert count_by_sql() == 3
    Warehouse(spark, warehouse.root).create_tables()
    assert count_by_sql() == 3


def test_scratch_tables_are_written_to_shared_dir(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert not any(Path(urlsplit(path).path).exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_materialized_decorator_deletes_intermediate_files(spark):
    intermediate_files = []

    @materialized
    def get_distinct_halves(df):
        halves_df = materialize(df.selectExpr("id div 2 AS half"))
        intermediate_files.extend(halves_df.inputFiles())
        return halves_df.distinct()

    assert sorted_rows(get_distinct_halves(spark.range(4))) == [(0,), (1,)]
    assert intermediate_files and not any(
        Path(urlsplit(path).path).exists() for path in intermediate_files
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert shared_folder(session) == "hdfs:///shared"


def test_local_session_defaults_to_temporary_shared_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert shared_folder(session) == shared_folder(session)
    assert Path(shared_folder(session)).parent == tmp_path
