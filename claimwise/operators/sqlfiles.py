"""Reference SQL kept beside the operators.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect, over the
tables registered under their own names) what the operator of that name
returns.  The test-suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
