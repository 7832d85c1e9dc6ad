"""Reference implementations of the queries in plain DuckDB SQL, using the default settings.

Each file defines one table from the raw tables and other files, favouring simplicity over scalability. The library
never runs them; the tests compare the Spark query results against them.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def definitions() -> dict[str, str]:
    """Return each table's SELECT statement, keyed by table name."""
    files = [
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def get_dependencies(name: str) -> list[str]:
    """Return a table's direct dependencies among the tables defined in this package."""
    return [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", definitions()[name])
        if table in definitions()
    ]


def build_statement(name: str) -> str:
    """Build a statement that computes a table from the raw tables, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        if table not in ctes:
            for dependency in get_dependencies(table):
                add_cte(dependency)
            ctes[table] = f"{table} AS MATERIALIZED (\n{definitions()[table]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
