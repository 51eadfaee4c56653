"""Reference SQL for the tables and analyses, in DuckDB's dialect.

Each statement lives in the ``sql`` folder next to the code it describes. The queries are deliberately
unoptimized, with joins fully expanded, so they serve as documentation and as an independent check of
the Spark plans on a sample of the data. The library never runs them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    sql = _load_sql_files()[name]
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if dependency in _load_sql_files() and dependency not in resolved:
            _collect_dependencies(dependency, resolved)
    resolved[name] = sql
    return resolved


def statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_load_sql_files())


def statement(name: str) -> str:
    """Build a single query over the raw tables, with the named statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
