"""Reference definitions of each job's output in DuckDB SQL. The tests compare the jobs against them.

``sql/<name>.sql`` contains one query over the input tables. A ``-- uses: a, b`` line declares dependencies
on other definitions, whose results the query can then read as tables.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_FOLDER = files("keyflow.plans") / "sql"


def list_definition_names() -> set[str]:
    """Return the names of all definitions, including both jobs and their shared dependencies."""
    return {
        entry.name.removesuffix(".sql")
        for entry in SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    }


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for the definition ``name``, with all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = (SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
