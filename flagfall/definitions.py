"""DuckDB reference queries that define each job's expected output for tests.

A job's query is stored in ``sql/<job>.sql`` in the job's package. It can reference the tables in a
data directory and the shared CTEs in ``sql_steps/``, which are prepended as needed.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from types import ModuleType

import flagfall


def load_sql_definitions(package: ModuleType = flagfall) -> dict[str, str]:
    """Return a self-contained query for each job with a SQL file in the package's subpackages."""
    return {
        name: prepend_ctes(sql)
        for name, sql in _read_sql_files(package, "*/sql/*.sql").items()
    }


def prepend_ctes(query: str) -> str:
    """Prepend a ``WITH`` clause defining the query's direct and transitive CTE dependencies."""
    ctes = _read_sql_files(flagfall, "sql_steps/*.sql")

    def resolve_dependencies(sql: str) -> list[str]:
        names = [
            name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql) if name in ctes
        ]
        return [
            cte for name in names for cte in (*resolve_dependencies(ctes[name]), name)
        ]

    dependencies = dict.fromkeys(resolve_dependencies(query))
    clauses = ",\n".join(f"{name} AS (\n{ctes[name]})" for name in dependencies)
    return f"WITH {clauses}\nSELECT * FROM (\n{query})" if clauses else query


@cache
def _read_sql_files(package: ModuleType, pattern: str) -> dict[str, str]:
    files = sorted(Path(package.__file__).parent.glob(pattern))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
