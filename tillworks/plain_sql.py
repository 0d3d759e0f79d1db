"""Reference DuckDB SQL that defines each job's expected output.

The statements are stored in a ``sql`` directory next to the jobs, one file per job. They favour
simplicity over scalability, so they serve as both a specification and an independent check.
A ``-- with: a, b`` directive includes the statements ``a`` and ``b`` as CTEs. Files used only as
shared CTEs have names that start with an underscore.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return the complete SQL statement of each job that has one, keyed by job name."""
    sql_files = _read_sql_files(*extra_dirs)
    ctes = {name.lstrip("_"): sql for name, sql in sql_files.items()}
    return {
        name: _prepend_ctes(sql, ctes)
        for name, sql in sql_files.items()
        if name in ctes
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` declares as dependencies."""
    return _prepend_ctes(
        statement, {name.lstrip("_"): sql for name, sql in _read_sql_files().items()}
    )


def _read_sql_files(*extra_dirs: Path) -> dict[str, str]:
    paths = (
        path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in sorted(root.rglob("*.sql"))
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _prepend_ctes(sql: str, ctes: dict[str, str]) -> str:
    clauses = [
        f"{name} AS MATERIALIZED (\n{ctes[name]})"
        for name in _resolve_dependencies(sql, ctes)
    ]
    return (
        "WITH " + ",\n".join(clauses) + f"\nSELECT * FROM (\n{sql})" if clauses else sql
    )


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the names of the CTEs that ``sql`` transitively depends on, in topological order."""
    declared = " ".join(re.findall(r"^-- with: (.*)$", sql, re.MULTILINE))
    dependencies = []
    for name in re.findall(r"\w+", declared):
        dependencies += [*_resolve_dependencies(ctes[name], ctes), name]
    return list(dict.fromkeys(dependencies))
