"""Expected-result SQL for the jobs, written the naive way for DuckDB.

Each ``sql/<name>.sql`` states what the job of that name returns, over views
named ``geo_events``, ``geo_events_late`` and ``geo_cities``.  The SQL is
deliberately brute force (every point against every zone, every pair of
positions) so that it shares no plan with the Spark jobs it checks.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
