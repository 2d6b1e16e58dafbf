"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The queries favor clarity over performance, using self-joins and correlated subqueries to stay independent of
the Spark implementation. The tests compare the two outputs. A ``-- uses: a, b`` line declares the other
SQL files that a query reads as relations.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return files(__package__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named relation, with its dependencies as CTEs."""
    sql_by_relation: dict[str, str] = {}

    def add_relation(relation: str) -> None:
        if relation in sql_by_relation:
            return
        sql = files(__package__).joinpath(f"{relation}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_relation(dependency)
        sql_by_relation[relation] = sql

    add_relation(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in sql_by_relation.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
