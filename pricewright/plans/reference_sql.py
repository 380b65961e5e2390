"""Reference SQL for the named queries that a SQL statement can state exactly.

Each ``sql/<query>.sql`` file (next to the plans, or next to the streaming jobs) computes the same result as the query of that
name, written for DuckDB over the input tables registered as views under
their table names. The tests compare every query that has one against it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (
    Path(__file__).with_name("sql"),
    Path(__file__).parent.parent / "streaming" / "sql",
)


def _files() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in d.glob("*.sql")}


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return _files()[name].read_text()
