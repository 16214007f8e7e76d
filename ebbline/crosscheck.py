"""Independent DuckDB SQL implementations of the jobs, used to validate their results on a small extract.

Each package stores its queries in its ``sql`` directory, one per file. A query references input tables by
name and declares its dependencies on other queries in a ``-- Uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

QUERY_NAMES = frozenset(_SQL_FILES)


def load_query(name: str) -> str:
    """Load the named query with all its dependencies included."""
    return prepend_dependency_ctes(_read_sql(name))


def prepend_dependency_ctes(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as common table expressions."""
    graph, pending = {}, _uses(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _uses(_read_sql(name))
            pending += graph[name]
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_read_sql(name)})"
        for name in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _uses(sql: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
