"""Parquet input tables, always validated against and then read with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from adtally.schemas import TableSpec
from adtally.sources.files import DataFile, Location
from adtally.sources.source import SchemaError
from adtally.sources.tables import Table, create_empty_df

FOOTER_READERS = 32


class ParquetFolder:
    """A directory that stores each table as ``NAME.parquet``, either a single file or a directory of files.

    Tables that jobs have published there are also read, so one job's output directory can be another's input.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def path_of(self, spec: TableSpec) -> str:
        return f"{self.path}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        if published_table := self._published(spec):
            return published_table.read()
        _list_validated_files(self.spark, self.path_of(spec), spec)
        return (
            self.spark.read.schema(spec.ddl)
            .parquet(self.path_of(spec))
            .select(spec.columns)
        )

    def stream(self, spec: TableSpec) -> DataFrame:
        return read_stream(self.spark, self.path_of(spec), spec)

    def check(self, spec: TableSpec) -> None:
        self.read(spec)

    def files(self, spec: TableSpec) -> list[DataFile]:
        published_table = self._published(spec)
        return (
            published_table.files()
            if published_table
            else _list_validated_files(self.spark, self.path_of(spec), spec)
        )

    def size(self, spec: TableSpec) -> int:
        return sum(file.size for file in self.files(spec))

    def _published(self, spec: TableSpec) -> Table | None:
        table = Table(Location(self.spark, f"{self.path}/{spec.name}"), spec)
        return table if table.exists() else None


@lru_cache(maxsize=2**20)
def _validate_file_schema(spark: SparkSession, spec: TableSpec, file: DataFile) -> None:
    location = Location(spark, file.path)
    footer_length = (
        int.from_bytes(location.read_bytes(max(file.size - 8, 0))[:4], "little") + 8
    )
    arrow_schema = pq.read_schema(
        pa.BufferReader(location.read_bytes(max(file.size - footer_length, 0)))
    )
    actual_types = {
        field.name: from_arrow_type(
            field.type, prefer_timestamp_ntz=True
        ).simpleString()
        for field in arrow_schema
        if field.name in spec.types
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in spec.types.items()
        if actual_types.get(name) != expected_type and f"/{name}=" not in file.path
    ]
    if mismatches:
        raise SchemaError(f"{file.path}: {'; '.join(mismatches)}")


def _list_validated_files(
    spark: SparkSession, path: str, spec: TableSpec
) -> list[DataFile]:
    """List the data files at a path, validating each footer against the declared schema once.

    Spark reads a column missing from a file as null, which could make all mappings appear inactive
    and tombstone the report's rows.
    """
    files = Location(spark, path).data_files()
    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        list(pool.map(partial(_validate_file_schema, spark, spec), files))
    return files


def read_files(
    spark: SparkSession, spec: TableSpec, files: Sequence[DataFile]
) -> DataFrame:
    """Read a subset of a table's files, including any partition columns encoded in their paths."""
    if not files:
        return create_empty_df(spark, spec)
    reader = spark.read.schema(spec.ddl)
    if partition_match := re.match(
        rf"(.*?)/(?:{'|'.join(spec.columns)})=", files[0].path
    ):
        reader = reader.option("basePath", partition_match[1])
    return reader.parquet(*(file.path for file in files)).select(spec.columns)


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from a Parquet directory."""
    return ParquetFolder(spark, data_dir).read(spec)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read multiple tables from a Parquet directory, in the order given."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, max_files: int | None = None
) -> DataFrame:
    """Stream a directory of Parquet files, reading at most ``max_files`` new files per micro-batch."""
    _list_validated_files(spark, path, spec)
    reader = spark.readStream.schema(spec.ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if Location(spark, path).is_file():
        # The streaming file source requires a directory or glob, so convert a single file path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)
