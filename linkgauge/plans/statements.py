"""Reference SQL for validating each query's result with DuckDB.

A file in ``sql/`` may select from the input tables and from the other files, by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by file name without the extension."""
    sql_dir = files("linkgauge.plans") / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def standalone_sql(name: str) -> str:
    """Build a statement that reads only the input tables, inlining its dependencies as CTEs."""
    statements = load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = [
                ref
                for ref in _TABLE_NAME.findall(statements[current])
                if ref in statements
            ]
            pending += dependencies[current]
    *cte_names, _ = TopologicalSorter(dependencies).static_order()
    if not cte_names:
        return statements[name]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
