"""Sums and ratios of impressions and clicks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schemas import MEASURES


def sum_measures() -> list[Column]:
    """Sum both measures with the report's null semantics: nulls are ignored, and an all-null group yields null."""
    return [F.sum(name).alias(name) for name in MEASURES]


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_measures_or_zero() -> list[Column]:
    """Sum both measures, treating nulls as 0."""
    return [total(name).alias(name) for name in MEASURES]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))
