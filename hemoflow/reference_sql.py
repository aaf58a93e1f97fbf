"""Plain SQL statements of what some jobs return, for cross-checking.

Each ``<name>.sql`` file beside a job's module states the job's result as
one SELECT over the raw tables, registered as views under their table
names.  They are written for DuckDB and serve as an independent check of the
Spark code in the tests; the jobs do not run them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def available() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str | None:
    path = available().get(name)
    return path.read_text() if path else None
