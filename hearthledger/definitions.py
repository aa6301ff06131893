"""Reference SQL definitions of the jobs' output under the default settings.

Each package stores them in its ``sql`` directory, in the DuckDB dialect. They favour clarity over speed
and share no code with the jobs, so tests can compare the two implementations. A statement references
source tables by name and other statements by file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_definitions() -> list[str]:
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Return the definition of ``name`` as a single query that depends only on source tables."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
