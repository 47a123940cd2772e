"""Reference SQL definitions of the named queries, in DuckDB's dialect.

Each definition is stored in the ``sql`` folder of its query's package. They favour clarity over
performance, and the tests check the Spark results against them. ``${name}`` references another definition.
"""

from __future__ import annotations

import re
from importlib.resources import files

PACKAGES = ("plans", "streaming", "audits", "analytics")


def expand_sql_references(statement: str) -> str:
    """Replace each ``${name}`` with the referenced SQL as a parenthesized subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{get_query_sql(match[1])}\n)", statement
    )


def get_query_sql(name: str) -> str:
    """Return a query's fully expanded SQL, which references tables by their declared names."""
    for package in PACKAGES:
        sql_file = files("adtally") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return expand_sql_references(sql_file.read_text(encoding="utf-8").strip())
    raise KeyError(f"no SQL definition of {name}")
