"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file is written against the raw tables registered
as views under their own names.  The SQL is an independent statement of
the query's result, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
