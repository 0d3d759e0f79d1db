"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import sample_data
from tillworks.cli import main
from tillworks.jobs import all_jobs


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_run_prints_or_writes_result(spark, tmp_path, capsys):
    command = ["run", "best_sellers", sample_data("sf0.001")]
    assert main(command, spark) == 0
    assert "unidades_vendidas" in capsys.readouterr().out
    assert (
        main([*command, "--set", "top=7", "--output", str(tmp_path / "result")], spark)
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


@pytest.mark.parametrize(
    ("option", "complaint"),
    [
        ("--target-dir=reports", "best_sellers takes no target_dir"),
        ("--set=year=2023", "best_sellers has no numeric parameter year"),
        ("--set=top=many", "invalid literal"),
    ],
)
def test_run_rejects_invalid_job_option(spark, capsys, option, complaint):
    with pytest.raises(SystemExit):
        main(["run", "best_sellers", "warehouse", option], spark)
    assert complaint in capsys.readouterr().err


def test_invalid_export_returns_nonzero_exit_code(spark, tmp_path, caplog):
    (tmp_path / "orders.csv").write_text("id\n1\n")
    command = [
        "load",
        str(tmp_path),
        "https://feed.example/products",
        str(tmp_path / "warehouse"),
    ]
    assert main(command, spark) == 1
    assert "orders has malformed" in caplog.text
