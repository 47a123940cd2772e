"""Named queries that expose individual refresh steps, for tracing how a value was computed."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.times import DEFAULT_AS_OF
from adtally.operators import attribution, mappings, reconcile, scopes, triggers
from adtally.operators.attribution import INPUT_TABLES, has_creative
from adtally.operators.conflicts import CREATIVE, FALLBACK, VETOED
from adtally.operators.ranges import expand_to_calendar_days
from adtally.operators.reconcile import Changes
from adtally.plans import previews, report
from adtally.plans.inputs import (
    read_inputs,
    read_requested_ids,
    read_requested_inputs,
    read_requests,
)
from adtally.plans.refresh import Refresh, publish_changes
from adtally.schemas import (
    FACTS,
    FLIGHT,
    ID,
    IMPORT,
    IMPORT_METADATA,
    LINE_ITEM,
    MAPS,
    MEASURES,
    REPORT,
)
from adtally.session import run_concurrently
from adtally.sources.folder import ParquetFolder, read_table, read_tables
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse


def _read_requested_maps(spark: SparkSession, data_dir: str, id_type: str) -> DataFrame:
    maps_df = scopes.maps_in_scope(
        read_table(spark, data_dir, MAPS), read_requested_ids(spark, data_dir, id_type)
    )
    return maps_df.select(MAPS.columns)


def _read_mapping_days(spark: SparkSession, data_dir: str, *outcomes: str) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    periods_df = mappings.build_mapping_periods(inputs.maps, inputs.conflicts).filter(
        F.col("outcome").isin(*outcomes)
    )
    return expand_to_calendar_days(periods_df.drop("outcome"), inputs.calendar)


def _read_attributed_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.attribute_delivery(read_inputs(spark, data_dir))


def _compute_flight_changes(spark: SparkSession, data_dir: str) -> Changes:
    requests_df = read_requests(spark, data_dir, FLIGHT)
    return Refresh.prepare(
        read_inputs(spark, data_dir), requests_df, ScratchDir(spark)
    ).changes(DEFAULT_AS_OF)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema of each table that a refresh reads and return its row count."""
    folder = ParquetFolder(spark, data_dir)
    specs = (*INPUT_TABLES, REPORT)
    run_concurrently(spark, *(partial(folder.check, spec) for spec in specs))
    count_dfs = [
        folder.read(spec).agg(F.lit(spec.name), F.count("*")) for spec in specs
    ]
    return reduce(DataFrame.union, count_dfs).toDF("table_name", "n_rows")


def route_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid request to a flight or import and flag whether it may tombstone rows."""
    return triggers.route(read_requests(spark, data_dir))


def scope_li_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings for the requested line items."""
    return _read_requested_maps(spark, data_dir, LINE_ITEM)


def scope_flight_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings for the requested flights, regardless of prefix."""
    return _read_requested_maps(spark, data_dir, FLIGHT)


def scope_import_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts for the requested imports, with the ID as given in the request."""
    facts_df = scopes.facts_in_scope(
        read_table(spark, data_dir, FACTS), read_requested_ids(spark, data_dir, IMPORT)
    )
    return facts_df.select(ID, "import_record_id", *FACTS.key, *MEASURES)


def scope_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each requested ID has any rows to write."""
    return previews.flag_scopes_with_rows(
        read_requested_inputs(spark, data_dir), read_requested_ids(spark, data_dir)
    )


def active_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active mappings."""
    return mappings.filter_active(read_table(spark, data_dir, MAPS))


def within_conflict_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days on which each active mapping has a within-flight conflict."""
    return _read_mapping_days(spark, data_dir, FALLBACK, VETOED)


def veto_cross_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapping days with a within-flight conflict, excluding those vetoed by a cross-flight conflict."""
    return _read_mapping_days(spark, data_dir, FALLBACK)


def distinct_placement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement days that count towards a flight total, deduplicated per line item and vendor."""
    inputs = read_inputs(spark, data_dir)
    return mappings.get_fallback_days(
        mappings.build_mapping_periods(inputs.maps, inputs.conflicts), inputs.calendar
    )


def attach_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery by placement, day and import time zone."""
    return attribution.aggregate_by_time_zone(
        *read_tables(spark, data_dir, FACTS, IMPORT_METADATA)
    )


def exclude_conflicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join placement days to each matching mapping, excluding days with conflicts."""
    return _read_attributed_delivery(spark, data_dir).filter(has_creative())


def join_conflict_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join placement days to each line item whose flight total they contribute to."""
    return (
        _read_attributed_delivery(spark, data_dir)
        .filter(~has_creative())
        .drop("creative_rtb_id")
    )


def sum_by_creative_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery by line item, creative, time zone and day."""
    return attribution.aggregate_line_item_days(exclude_conflicted(spark, data_dir))


def sum_by_flight_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery that has no creative by line item, time zone and day."""
    return attribution.aggregate_line_item_days(
        _read_attributed_delivery(spark, data_dir).filter(~has_creative())
    ).drop("creative_rtb_id")


def union_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both creative-level and flight-level totals per line item, labelled with their ``grain``."""
    totals_df = attribution.aggregate_line_item_days(
        _read_attributed_delivery(spark, data_dir)
    )
    return totals_df.withColumn(
        "grain", F.when(has_creative(), CREATIVE).otherwise(FALLBACK)
    )


def project_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expected report row with its source line item."""
    totals_df = attribution.aggregate_line_item_days(
        _read_attributed_delivery(spark, data_dir)
    )
    return totals_df.select("li_code", *attribution.report_columns(DEFAULT_AS_OF))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creative-level report rows in display order (date descending)."""
    creative_df = report.build_creative_rows(
        read_inputs(spark, data_dir), DEFAULT_AS_OF
    )
    return creative_df.orderBy(F.desc("date"), "flight_id", "creative_id", "time_zone")


def owned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that the line item and flight requests may modify."""
    flights_df = (
        triggers.route(read_requests(spark, data_dir, LINE_ITEM, FLIGHT))
        .select("flight_id")
        .distinct()
    )
    return reconcile.get_owned_rows(read_table(spark, data_dir, REPORT), flights_df)


def matched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that the flight requests overwrite."""
    return _compute_flight_changes(spark, data_dir).matched(
        read_table(spark, data_dir, REPORT)
    )


def stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that are no longer expected for the requested flights, unmodified."""
    return _compute_flight_changes(spark, data_dir).stale(
        read_table(spark, data_dir, REPORT)
    )


def tombstone_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tombstones produced by the flight requests."""
    changes = _compute_flight_changes(spark, data_dir)
    return changes.tombstone(changes.stale(read_table(spark, data_dir, REPORT)))


def tombstone_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tombstones for all owned rows of requested flights that have no expected rows."""
    changes = _compute_flight_changes(spark, data_dir)
    empty_flights_df = changes.swept.join(
        changes.writes.select("flight_id").distinct(), "flight_id", "left_anti"
    )
    return changes.tombstone(
        reconcile.get_owned_rows(read_table(spark, data_dir, REPORT), empty_flights_df)
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report with the requested flights' rows upserted, without tombstoning."""
    return reconcile.upsert(
        read_table(spark, data_dir, REPORT),
        _compute_flight_changes(spark, data_dir).writes,
    )


def write_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a published report in place and read back the requested flights' rows for all providers."""
    warehouse = Warehouse.open(spark, data_dir)
    table = warehouse.table(REPORT)
    changes, _ = run_concurrently(
        spark,
        lambda: _compute_flight_changes(spark, data_dir),
        lambda: table.replace(warehouse.source.read(REPORT)),
    )
    publish_changes(warehouse, changes)
    flights_df = (
        triggers.route(read_requests(spark, data_dir, FLIGHT))
        .select("flight_id")
        .distinct()
    )
    return reconcile.join_by_flight(
        table.read(near=flights_df), flights_df, "left_semi"
    ).select(REPORT.columns)
