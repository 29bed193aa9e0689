"""Reference SQL queries for cross-checking job output against a second engine.

Each ``<name>.sql`` file is located next to its job and is written for DuckDB, against views named
after the input tables. A ``-- uses: a, b`` line makes ``a.sql`` and ``b.sql`` available as CTEs
with those names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def build_reference_sql(name: str) -> str:
    """Build a job's full reference query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    body = _load_statements()[name]
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def has_reference_sql(name: str) -> bool:
    return name in _load_statements()
