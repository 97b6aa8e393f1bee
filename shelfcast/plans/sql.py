"""Reference SQL queries for validating job outputs with DuckDB on small datasets.

Queries reference input tables by name. A `-- uses: a, b as c` directive includes other queries as common
table expressions (CTEs), where `b as c` substitutes `b` for `c` in all subsequent queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]


def load_sql(name: str) -> str:
    """Load the query in `<name>.sql`, recursively including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        if alias in ctes:
            return
        (sql_path,) = _PACKAGE_DIR.rglob(f"{query_name}.sql")
        query = sql_path.read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for entry in directive.split(", "):
                dependency, _, dependency_alias = entry.partition(" as ")
                add_cte(dependency, dependency_alias or dependency)
        ctes[alias] = query

    add_cte(name, name)
    cte_definitions = ",\n".join(
        f"{alias} AS (\n{query})" for alias, query in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
