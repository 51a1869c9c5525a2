"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/<name>.sql`` file reads the raw tables as views named after them and computes
the same result as the job of the same name, written independently as plain SQL.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
