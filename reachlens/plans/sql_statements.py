"""DuckDB SQL that states what a query returns at its default parameters.

Each ``sql/<query>.sql`` file runs over views named after the input tables
and is used by the tests as an independent statement of the query's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

QUERIES: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
