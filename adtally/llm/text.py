"""Column expressions for plain text. Whitespace means ASCII whitespace, and null is treated as an empty string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("bigint")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    # Single spaces need no replacement, and skipping them avoids most of the work.
    return F.regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")
