"""Named queries that run data quality audits on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.audits import conflicts, delivery, imports, inputs, mappings, report
from adtally.functions.times import DEFAULT_AS_OF
from adtally.operators.attribution import build_expected_report
from adtally.plans.inputs import read_inputs
from adtally.schemas import (
    CALENDAR,
    CONFLICTS,
    FACTS,
    IMPORT_LOG,
    IMPORT_METADATA,
    LATE_FACTS,
    MAP_EDITS,
    MAPS,
    REPORT,
)
from adtally.sources.folder import read_table, read_tables
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse


def _load_stored_and_expected(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, REPORT), build_expected_report(
        read_inputs(spark, data_dir), DEFAULT_AS_OF
    )


def attribute_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to its matching mappings and show whether it is included in the report."""
    return delivery.trace_facts(read_inputs(spark, data_dir))


def attribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily raw delivery into reported delivery and exclusions by reason."""
    return delivery.build_attribution_funnel(read_inputs(spark, data_dir))


def withheld_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delivery withheld from each line item due to conflicts and calendar gaps."""
    return delivery.compute_withheld_delivery(read_inputs(spark, data_dir))


def overcounted_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivery that the report counts more than once."""
    return delivery.find_overcounted_days(read_inputs(spark, data_dir))


def partial_import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report rows that an import refresh would overwrite with a partial sum."""
    return delivery.compute_partial_totals(
        read_inputs(spark, data_dir), ScratchDir(spark)
    )


def unmapped_delivery_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which placements delivered without a mapping."""
    return delivery.find_unmapped_periods(*read_tables(spark, data_dir, FACTS, MAPS))


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how pending late-arriving facts would change each campaign's daily totals."""
    return delivery.restatement_deltas(*read_tables(spark, data_dir, FACTS, LATE_FACTS))


def classify_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line item's conflicts by type."""
    return conflicts.classify(read_table(spark, data_dir, CONFLICTS))


def merge_conflict_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each line item's conflicts into contiguous date ranges."""
    return conflicts.find_blocked_periods(read_table(spark, data_dir, CONFLICTS))


def detect_alignment_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the conflict register from the mappings and write it as a table."""
    return conflicts.rebuild_register(Warehouse.open(spark, data_dir, output_dir))


def conflict_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and stale entries in the conflict register."""
    return conflicts.compare_register(
        *read_tables(spark, data_dir, MAPS, CONFLICTS, CALENDAR)
    )


def conflict_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of line items whose conflicts must be resolved together."""
    return conflicts.find_conflict_clusters(
        read_table(spark, data_dir, CONFLICTS), ScratchDir(spark)
    )


def expand_map_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily lookup from placement to line item."""
    return mappings.build_daily_lookup(
        *read_tables(spark, data_dir, MAPS, CONFLICTS, CALENDAR)
    )


def mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps between each placement's active mappings."""
    return mappings.find_mapping_gaps(read_table(spark, data_dir, MAPS))


def flight_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that are mapped under multiple line item prefixes."""
    return mappings.find_code_collisions(read_table(spark, data_dir, MAPS))


def near_miss_vendor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match mistyped vendor ids to unmapped placements."""
    return mappings.find_fuzzy_matches(*read_tables(spark, data_dir, MAPS, FACTS))


def map_edit_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items affected by mapping edits, with their distance from an edited line item."""
    return mappings.find_affected_line_items(
        *read_tables(spark, data_dir, MAP_EDITS, MAPS), ScratchDir(spark)
    )


def import_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the import log, metadata and facts are consistent for each import."""
    return imports.check_log(
        *read_tables(spark, data_dir, IMPORT_LOG, IMPORT_METADATA, FACTS)
    )


def import_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for facts outside their report's declared date window."""
    return imports.check_windows(*read_tables(spark, data_dir, IMPORT_METADATA, FACTS))


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from delivery to load, to show when a day's data can be considered final."""
    return imports.compute_lag_distribution(
        *read_tables(spark, data_dir, FACTS, IMPORT_METADATA)
    )


def validate_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid input rows and return the violation count for each rule."""
    return inputs.validate(
        Warehouse.open(spark, data_dir, output_dir),
        read_table(spark, data_dir, LATE_FACTS),
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored report and in the recomputed report."""
    return report.key_violations(*_load_stored_and_expected(spark, data_dir))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift per flight between the stored report and one recomputed from current inputs."""
    return report.summarize_drift(*_load_stored_and_expected(spark, data_dir))


def mixed_grain_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are double-counted because they have both flight-level and creative-level rows."""
    return report.find_mixed_grain_days(read_table(spark, data_dir, REPORT))


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backfilled providers with the main provider on overlapping days."""
    return report.provider_overlap(read_table(spark, data_dir, REPORT))
