"""Read job inputs from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import pruning, triggers
from adtally.operators.attribution import AttributionInputs
from adtally.schemas import CONFLICTS, FACTS, IMPORT_METADATA, MAPS, REQUESTS
from adtally.sources.folder import ParquetFolder, read_table, read_tables
from adtally.sources.scratch import ScratchDir


def read_inputs(spark: SparkSession, data_dir: str) -> AttributionInputs:
    """Read the five attribution input tables from ``data_dir``."""
    return AttributionInputs.load(ParquetFolder(spark, data_dir).read)


def read_creative_inputs(spark: SparkSession, data_dir: str) -> AttributionInputs:
    """Read the four input tables needed for creative-level rows (all except the calendar)."""
    return AttributionInputs(
        *read_tables(spark, data_dir, FACTS, IMPORT_METADATA, MAPS, CONFLICTS)
    )


def read_requests(spark: SparkSession, data_dir: str, *id_types: str) -> DataFrame:
    """Read refresh requests as triggers, optionally filtered to ``id_types``."""
    requests = read_table(spark, data_dir, REQUESTS)
    return triggers.validate(
        triggers.filter_by_id_type(requests, *id_types) if id_types else requests
    )


def read_requested_ids(spark: SparkSession, data_dir: str, *id_types: str) -> DataFrame:
    """Read the distinct (type, id) pairs of the valid refresh requests."""
    return triggers.distinct_ids(read_requests(spark, data_dir, *id_types))


def read_requested_inputs(
    spark: SparkSession, data_dir: str, *id_types: str
) -> AttributionInputs:
    """Read the input tables, pruned to the data that the refresh requests need."""
    return pruning.prune_for_ids(
        read_inputs(spark, data_dir),
        read_requested_ids(spark, data_dir, *id_types),
        ScratchDir(spark),
    )
