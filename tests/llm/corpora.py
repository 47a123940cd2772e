"""Helpers for building and inspecting small test corpora."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "id",
    "row",
    "hash",
    "digest",
    "content",
    "kept",
    "word",
    "words",
    "bits",
    "size",
    "doc",
    "_salt",
    "a.b",
)


def table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        ddl,
    )


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*CLASHING_COLUMNS, *extra_cols)
            if name not in df.columns
        ),
    )


def sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def to_sorted_tuples(data: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with nulls first."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
