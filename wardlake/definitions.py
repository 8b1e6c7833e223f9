"""Independent reference SQL definitions of the expected query results.

Each package stores them in its ``sql`` directory. They use the DuckDB dialect and read views named
after the datasets. ``{{name}}`` includes the statement in ``name.sql``, so shared concepts such as
a stay are defined once. The tests compare each query against its SQL definition, if it has one.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and models cannot be expressed in SQL."""
    return name in _find_definition_files()


def load_sql_definition(name: str) -> str:
    """Load a SQL statement, recursively expanding its includes as subqueries."""
    statement = _find_definition_files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE.sub(
        lambda match: f"(\n{load_sql_definition(match[1])}\n)", statement
    )
