"""Full-report jobs: rebuild, reconcile, repair and export."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import extract_flight_id
from adtally.operators.attribution import (
    AttributionInputs,
    attribute_delivery,
    creative_id,
    build_expected_report,
    aggregate_line_item_days,
)
from adtally.operators.reconcile import compute_full_changes, keep_newest, repeated_keys
from adtally.plans.refresh import read_validated_inputs
from adtally.schemas import MEASURES, REPORT, TableSpec
from adtally.sources.ordered import in_file_order, number_rows
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse

REBUILT_REPORT = TableSpec("expected_delivery", REPORT.types)
UNRECONCILED_FLIGHTS = TableSpec(
    "unreconciled_flights", {"flight_id": "string", "n_repeated_keys": "bigint"}
)


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique has duplicates."""


def rebuild_report(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Recompute the report from the input tables only and publish it as ``expected_delivery``."""
    table = warehouse.table(REBUILT_REPORT)
    table.replace(build_expected_report(warehouse.inputs(), as_of))
    return table.read()


def reconcile_report(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Reconcile every flight in the stored report with its expected rows.

    Flights whose expected rows contain duplicate keys are left unchanged. These flights are
    returned and published as ``unreconciled_flights``.
    """
    unreconciled_table = warehouse.table(UNRECONCILED_FLIGHTS)
    with ScratchDir(warehouse.spark) as scratch:
        expected_df = scratch.save(
            build_expected_report(read_validated_inputs(warehouse), as_of)
        )
        unreconciled_table.replace(
            repeated_keys(expected_df)
            .groupBy("flight_id")
            .agg(F.count("*").alias("n_repeated_keys"))
        )
        skipped_flights_df = unreconciled_table.read().select("flight_id")
        warehouse.table(REPORT).update(
            lambda stored_df: compute_full_changes(
                stored_df, expected_df, skipped_flights_df, as_of
            ).apply(stored_df)
        )
    return unreconciled_table.read()


def require_unique_keys(report: DataFrame) -> None:
    """Raise ``DuplicateKeyError`` if the report contains duplicate keys."""
    if duplicate := repeated_keys(report).first():
        raise DuplicateKeyError(f"repeated report key: {duplicate.asDict()}")


def repair_report(warehouse: Warehouse) -> None:
    """Deduplicate the stored report by key, validating uniqueness before publishing."""
    warehouse.table(REPORT).update(keep_newest, audit=require_unique_keys)


def build_creative_rows(inputs: AttributionInputs, as_of: datetime) -> DataFrame:
    """Build the expected creative-level report rows."""
    return build_expected_report(replace(inputs, calendar=None), as_of)


def export_report(inputs: AttributionInputs, export_dir: str) -> DataFrame:
    """Write the creative-level report to a new directory, globally sorted by date descending.

    Returns the exported rows with ``row_no``, their position when the files are read in name order.
    """
    totals_df = aggregate_line_item_days(
        attribute_delivery(replace(inputs, calendar=None))
    )
    export_df = totals_df.select(
        "date",
        extract_flight_id().alias("flight_id"),
        creative_id(),
        "time_zone",
        *MEASURES,
    )
    in_file_order(export_df, F.desc("date"), *export_df.columns[1:]).write.parquet(
        export_dir
    )
    return number_rows(
        export_df.sparkSession.read.schema(export_df.schema).parquet(export_dir),
        "row_no",
    )
