"""DuckDB statements that state what some queries return, over views named like the tables.

Each ``<query>.sql`` file is an independent statement of one query's result, used to test the
Spark plans; ``oracle_queries()`` returns them keyed by query name.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
