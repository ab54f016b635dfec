"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor clarity over performance, and the tests validate the Spark queries against
them. A statement may select from the input tables and, by file name, from any other statement.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def _collect(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _FILES[name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _FILES:
                _collect(dependency, resolved)
        resolved[name] = sql
    return resolved


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _collect(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_FILES)
