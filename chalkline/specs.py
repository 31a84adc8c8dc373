"""Reference SQL queries for validating job output with DuckDB.

Each query is a ``.sql`` file next to its job. ``$name`` in a file refers to the result of
``name.sql``; input tables are referenced directly by name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)")


def spec_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_SQL_FILES)


def expand_sql(statement: str) -> str:
    """Make ``statement`` self-contained by recursively expanding its includes into common table expressions."""
    ctes: dict[str, str] = {}

    def resolve_include(match: re.Match[str]) -> str:
        name = match.group(1)
        if name not in ctes:
            ctes[name] = _INCLUDE_PATTERN.sub(
                resolve_include, _SQL_FILES[name].read_text(encoding="utf-8")
            )
        return name

    body = _INCLUDE_PATTERN.sub(resolve_include, statement)
    if not ctes:
        return body
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{body})"


def load_sql(name: str) -> str:
    """Load ``name.sql`` and expand its includes."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))
