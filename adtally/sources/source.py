"""The interface that input table sources must implement."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from adtally.schemas import TableSpec
from adtally.sources.files import DataFile


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def require_columns(
    df: DataFrame, spec: TableSpec, required_columns: Sequence[str]
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``SchemaError`` if a required column is missing."""
    if missing_columns := [name for name in required_columns if name not in df.columns]:
        raise SchemaError(f"{spec.name}: missing {', '.join(missing_columns)}")
    return df


class Source(Protocol):
    spark: SparkSession

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current contents with the declared types. Missing columns are never read as null."""

    def check(self, spec: TableSpec) -> None:
        """Raise ``SchemaError`` unless the table has the declared columns."""

    def files(self, spec: TableSpec) -> list[DataFile] | None:
        """Return the table's current Parquet files, or None if it is not file-based."""

    def size(self, spec: TableSpec) -> int:
        """Estimate the table's size in bytes when stored as Parquet."""
