"""DuckDB reference queries for cross-checking results independently of the Spark code.

They are stored in each package's ``sql`` directory and read the input tables by name. A query can
declare dependencies on others in a comment line::

    -- uses: typed_feed, orders = load_orders

``name`` includes that query as a CTE of the same name, shared with the other dependencies.
``alias = name`` resolves it in its own scope under an alias, which may shadow an input table.
"""

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def duckdb_sql(name: str) -> str:
    """Return the SQL for the named query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Add a query's dependencies to ``ctes`` in topological order and return the query body."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            alias, _, target = dependency.partition(" = ")
            if alias not in ctes:
                ctes[alias] = (
                    duckdb_sql(target) if target else _resolve_dependencies(alias, ctes)
                )
    return USES_PATTERN.sub("", sql)
