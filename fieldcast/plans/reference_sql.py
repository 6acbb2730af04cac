"""DuckDB statements that state what several jobs return, in plain join-and-filter form.

They read the tables registered as views under their own names and serve as an
independent check of the window- and lookup-based Spark plans.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    """Jobs that have a DuckDB statement."""
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def sql_text(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
