"""Mapping audits: coverage gaps, mistyped ids, code collisions and impact analysis for edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators import mappings
from adtally.operators.conflicts import FALLBACK
from adtally.operators.graphs import find_nearest_sources
from adtally.operators.joins import join_lookup
from adtally.operators.ranges import expand_to_calendar_days, find_gaps
from adtally.schemas import MAPS
from adtally.sources.scratch import ScratchDir

# Maximum length of a 64-bit placement id as a decimal string.
MAX_PLACEMENT_LENGTH = 20


def build_daily_lookup(
    maps: DataFrame, conflicts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build a lookup from placement and calendar day to line item, with a fallback flag."""
    # Each mapping expands to many rows, so repartition first to balance the work across tasks.
    periods = mappings.build_mapping_periods(maps, conflicts).repartition(*MAPS.key)
    return (
        expand_to_calendar_days(periods, calendar)
        .groupBy("vendor", "vendor_id", "li_code", F.col("date").alias("report_date"))
        .agg(
            F.count("*").alias("n_mappings"),
            F.count_distinct("creative_rtb_id").alias("n_creatives"),
            F.max(F.col("outcome") == FALLBACK).alias("is_fallback"),
        )
    )


def find_mapping_gaps(maps: DataFrame) -> DataFrame:
    """Find the date gaps between each placement's active mappings."""
    gaps = find_gaps(mappings.filter_active(maps), ["vendor", "vendor_id"])
    return gaps.withColumn(
        "n_days", F.datediff("gap_end", "gap_start").cast("bigint") + 1
    )


def find_code_collisions(maps: DataFrame) -> DataFrame:
    """Find line item codes that resolve to the same flight and count their shared creatives."""
    mapping_counts = (
        mappings.filter_to_shared_flights(mappings.filter_active(maps), maps)
        .groupBy("flight_id", "li_code", "creative_rtb_id")
        .agg(F.count("*").alias("n_mappings"))
    )
    codes_per_creative = mapping_counts.groupBy("flight_id", "creative_rtb_id").agg(
        F.count("*").alias("n_users")
    )
    codes_per_flight = mapping_counts.groupBy("flight_id").agg(
        F.count_distinct("li_code").alias("n_codes")
    )
    code_stats = (
        join_lookup(
            mapping_counts, codes_per_creative, ["flight_id", "creative_rtb_id"]
        )
        .groupBy("flight_id", "li_code")
        .agg(
            F.sum("n_mappings").alias("n_mappings"),
            F.count_if(F.col("n_users") > 1).alias("n_shared_creatives"),
        )
    )
    return join_lookup(code_stats, codes_per_flight, ["flight_id"]).select(
        "li_code", "flight_id", "n_codes", "n_mappings", "n_shared_creatives"
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, F.lit(1))


def _edit_key(position: Column, remaining_text: Column) -> Column:
    return F.struct(position.alias("position"), remaining_text.alias("rest"))


def find_fuzzy_matches(maps: DataFrame, facts: DataFrame) -> DataFrame:
    """Pair unmatched vendor ids with unmapped placements within an edit distance of one.

    Vendor ids are first stripped of surrounding spaces and leading zeros. Each placement is indexed
    by its full id (position 0) and by each single-character deletion. Each vendor id generates the
    join keys for a substitution, insertion or deletion. Every joined pair is a true match, and a key
    maps to at most one placement per possible character, so no pairwise comparison is needed.
    """
    placements = (
        facts.select("placement_id")
        .distinct()
        .withColumn("text", F.col("placement_id").cast("string"))
    )
    vendor_ids = (
        mappings.filter_active(maps).select(F.col("vendor_id").alias("text")).distinct()
    )
    text, position = F.col("text"), F.col("place")

    deletion_index = (
        placements.join(vendor_ids, "text", "left_anti")
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(text))))
        .select(
            "placement_id",
            "position",
            F.when(F.col("position") == 0, text)
            .otherwise(_delete_char_at(text, F.col("position")))
            .alias("rest"),
        )
    )
    deletion_variant = _delete_char_at(text, position)
    edit_keys = F.array(
        _edit_key(position, deletion_variant),
        _edit_key(position, text),
        _edit_key(F.lit(0), deletion_variant),
    )
    lookup_keys = (
        vendor_ids.join(placements, "text", "left_anti")
        .select(
            text.alias("vendor_id"), F.ltrim(F.trim(text), F.lit("0")).alias("text")
        )
        .filter(F.length(text) <= MAX_PLACEMENT_LENGTH + 1)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length(text) + 1)))
        .select("vendor_id", "text", F.inline(edit_keys))
    )
    edit_distance = (text != F.col("placement_id").cast("string")).cast("int")
    matches = lookup_keys.join(deletion_index, ["position", "rest"])
    return matches.select(
        "vendor_id", "placement_id", edit_distance.alias("distance")
    ).distinct()


def find_affected_line_items(
    edits: DataFrame, maps: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Find line items reachable from an edited one via shared placements, with the hop count to the nearest."""
    placement_key = F.concat_ws(":", F.length("vendor"), "vendor", "vendor_id")
    memberships = (
        mappings.filter_active(maps)
        .select(F.col("li_code").alias("node"), placement_key.alias("group"))
        .distinct()
    )
    edited_nodes = edits.select(F.col("li_code").alias("node")).distinct()
    return find_nearest_sources(memberships, edited_nodes, scratch).toDF(
        "li_code", "hops", "source_code"
    )
