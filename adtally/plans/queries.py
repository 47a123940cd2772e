"""Named queries that run a batch job over a directory of tables and return its result.

The input directory is never modified. Jobs that write output use a new warehouse under
``spark.checkpoint.dir``, unless they are given an ``output_dir``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.times import DEFAULT_AS_OF
from adtally.operators import attribution, late, scopes, triggers
from adtally.plans import backfill, corrections, previews, refresh, report, upkeep
from adtally.plans.inputs import (
    read_creative_inputs,
    read_inputs,
    read_requested_ids,
    read_requested_inputs,
    read_requests,
)
from adtally.schemas import (
    FACTS,
    FLIGHT,
    IMPORT,
    IMPORT_LOG,
    LATE_FACTS,
    LINE_ITEM,
    MAP_EDITS,
    MAPS,
    REPORT,
    REQUESTS,
    TRIGGER_BATCHES,
)
from adtally.sources.folder import read_table
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse


def _refresh_and_read_report(
    warehouse: Warehouse, requests: DataFrame, as_of: datetime
) -> DataFrame:
    refresh.apply_requests(warehouse, requests, as_of)
    return warehouse.read(REPORT)


def expected_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the full daily report from the inputs, write it as a table and return it."""
    return report.rebuild_report(Warehouse.open(spark, data_dir, output_dir), as_of)


def creative_delivery(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily delivery per flight and creative for days without conflicts."""
    return report.build_creative_rows(read_creative_inputs(spark, data_dir), as_of)


def fallback_delivery(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily flight totals for days when a line item has conflicting creatives."""
    return attribution.build_expected_report(
        read_inputs(spark, data_dir), as_of
    ).filter(F.col("creative_id").isNull())


def delivery_by_logged_provider(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the report with providers taken from the import log."""
    inputs = read_inputs(spark, data_dir)
    vendor_metadata = attribution.with_logged_vendor(
        inputs.metadata, read_table(spark, data_dir, IMPORT_LOG)
    )
    return attribution.build_expected_report_by_vendor(
        replace(inputs, metadata=ScratchDir(spark).save(vendor_metadata)), as_of
    )


def expected_delivery_by_request(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows that each requested line item, flight and import would write."""
    ids = read_requested_ids(spark, data_dir)
    return scopes.expected_rows_by_request(
        read_requested_inputs(spark, data_dir), ids, as_of
    )


def reconcile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reconcile every flight with the inputs and return the updated report."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    report.reconcile_report(warehouse, as_of)
    return warehouse.read(REPORT)


def refresh_li_code(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the line item requests and return the updated report."""
    return _refresh_and_read_report(
        Warehouse.open(spark, data_dir, output_dir),
        read_requests(spark, data_dir, LINE_ITEM),
        as_of,
    )


def refresh_flight_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the flight requests and return the updated report."""
    return _refresh_and_read_report(
        Warehouse.open(spark, data_dir, output_dir),
        read_requests(spark, data_dir, FLIGHT),
        as_of,
    )


def refresh_import_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply the import requests and return the updated report."""
    return _refresh_and_read_report(
        Warehouse.open(spark, data_dir, output_dir),
        read_requests(spark, data_dir, IMPORT),
        as_of,
    )


def apply_trigger_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply all requests in order and return the updated report."""
    return _refresh_and_read_report(
        Warehouse.open(spark, data_dir, output_dir),
        read_requests(spark, data_dir),
        as_of,
    )


def refresh_read_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply all requests using only the facts they need, and return the imports and dates that each one reads."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    warehouse.index_facts()
    refresh.apply_requests(warehouse, read_requests(spark, data_dir), as_of)
    return previews.read_sets(
        warehouse.inputs(), read_requested_ids(spark, data_dir), ScratchDir(spark)
    )


def change_set(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the rows that the flight requests insert and tombstone, for downstream consumers."""
    requests = read_requests(spark, data_dir, FLIGHT)
    changes = refresh.Refresh.prepare(
        read_inputs(spark, data_dir), requests, ScratchDir(spark)
    ).changes(as_of)
    return changes.change_set(read_table(spark, data_dir, REPORT))


def merge_late_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving facts and return the key, import id and counts of every fact."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    corrections.load_late_facts(warehouse, warehouse.source.read(LATE_FACTS))
    return warehouse.read(FACTS).select(*FACTS.key, *late.PRECEDENCE_COLUMNS)


def restate_late_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load late-arriving facts, refresh the affected flights and return the updated report."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    corrections.restate(warehouse, warehouse.source.read(LATE_FACTS), as_of)
    return warehouse.read(REPORT)


def refresh_after_map_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply mapping edits, refresh the affected line items and return the updated report."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    corrections.apply_map_edits(warehouse, warehouse.source.read(MAP_EDITS), as_of)
    return warehouse.read(REPORT)


def retract_failed_imports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Retract the facts of failed imports, refresh the affected flights and return the updated report."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    corrections.retract_imports(
        warehouse, corrections.find_failed_imports(warehouse.read(IMPORT_LOG)), as_of
    )
    return warehouse.read(REPORT)


def dedupe_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored report by key and return it."""
    warehouse = Warehouse.open(spark, data_dir, output_dir)
    report.repair_report(warehouse)
    return warehouse.read(REPORT)


def export_newest_first(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the creative-level report in descending date order and return the exported rows."""
    return report.export_report(
        read_creative_inputs(spark, data_dir),
        export_dir or ScratchDir(spark).new_path(),
    )


def load_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Take a typed snapshot of the source tables and return its row and null counts."""
    return upkeep.take_snapshot(Warehouse.open(spark, data_dir, output_dir))


def date_spine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the calendar with missing dates filled in."""
    return upkeep.complete_calendar(Warehouse.open(spark, data_dir, output_dir))


def encode_triggers(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Enqueue one message per valid request and return all messages in the stream directory."""
    warehouse = Warehouse.open(spark, data_dir)
    stream_dir = stream_dir or ScratchDir(spark).new_path()
    backfill.queue_requests(
        warehouse, warehouse.source.read(REQUESTS), stream_dir, as_of
    )
    queued = triggers.explode_batches(
        spark.read.schema(TRIGGER_BATCHES.ddl).parquet(stream_dir)
    )
    return queued.select(F.col("batch_id").alias("seq"), "partition_key", "data")


def plan_backfill(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Enqueue a refresh for each flight not updated since its latest import, and return those flights."""
    return backfill.queue_backfill(
        Warehouse.open(spark, data_dir),
        stream_dir or ScratchDir(spark).new_path(),
        as_of,
    )


def affected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights affected by each request."""
    return previews.get_affected_flights(
        read_requested_inputs(spark, data_dir), read_requests(spark, data_dir)
    )


def request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each request would add, replace and tombstone (dry run)."""
    ids = read_requested_ids(spark, data_dir)
    return previews.compute_impact(
        read_requested_inputs(spark, data_dir), read_table(spark, data_dir, REPORT), ids
    )


def independent_request_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split requests into groups that share no flights."""
    inputs = read_requested_inputs(spark, data_dir, IMPORT)
    return previews.find_independent_groups(
        inputs, read_requests(spark, data_dir), ScratchDir(spark)
    )


def map_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placements and date ranges to read for each requested line item or flight."""
    ids = read_requested_ids(spark, data_dir)
    return previews.mapping_spans(read_table(spark, data_dir, MAPS), ids)


def import_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placements and date ranges of every import."""
    return previews.import_spans(read_table(spark, data_dir, FACTS))


def prune_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active mappings that each import can affect."""
    return previews.find_mappings_overlapping_imports(
        read_table(spark, data_dir, FACTS), read_table(spark, data_dir, MAPS)
    )
