"""Result SQL for the jobs, one ``<job name>.sql`` file each in the
``sql`` folder beside this module.

Each file states in plain SQL (DuckDB dialect, over views named like the
input tables) what its job returns, independently of how the job computes
it. Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def all_queries() -> dict[str, str]:
    return {fn[:-4]: load(fn[:-4]) for fn in sorted(os.listdir(SQL_DIR)) if fn.endswith(".sql")}
