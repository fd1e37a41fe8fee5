"""DuckDB SQL reference implementations of selected queries, run against views named after the input tables.

The statements define the expected results and are not designed to scale. Tests compare the Spark output against them.
A statement can reference another statement by its file name.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, including the statements it depends on as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_file = files(__package__) / f"{cte_name}.sql"
        if cte_name not in ctes and sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
                add_cte(table)
            ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
