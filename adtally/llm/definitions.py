"""DuckDB SQL definitions of the corpus queries that can be expressed in plain SQL."""

from importlib.resources import files

EXACT_COPIES_SQL = (files(__package__) / "sql" / "exact_copies.sql").read_text(
    encoding="utf-8"
)
