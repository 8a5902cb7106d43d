"""Reference implementations of the jobs in single-node DuckDB SQL.

The statements live in the ``sql`` folders next to the jobs, and tests compare job output against
them. A statement can read other statements as tables by declaring them in a ``-- uses:`` line, and
can include a shared final step with a ``{name}`` placeholder.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"^\{(\w+)\}$", re.MULTILINE)


def get_statement_names() -> set[str]:
    """Return the names of all SQL statements."""
    return set(_SQL_FILES)


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statement(dep)})" for dep in _resolve_dependencies(name)
    )
    query = f"SELECT * FROM (\n{_load_statement(name)})"
    return f"WITH {ctes}\n{query}" if ctes else query


def _load_statement(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: _load_statement(match[1]), sql)


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statement(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )
