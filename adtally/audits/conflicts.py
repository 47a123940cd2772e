"""Audit and rebuild the conflict register using the actual overlaps in the mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators import mappings
from adtally.operators.conflicts import is_cross_flight, is_within_flight
from adtally.operators.graphs import connected_components
from adtally.operators.joins import join_date_ranges, join_lookup
from adtally.operators.ranges import compute_coverage, merge_ranges, with_calendar_rank
from adtally.schemas import CONFLICTS, MAPS
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse

LINE_ITEM_PAIR_KEY = ["li_code", "li_code_2"]
PLACEMENT_KEY = ["vendor", "vendor_id"]


def classify(conflicts: DataFrame) -> DataFrame:
    """Count each line item's conflicts by type and flag whether it may fall back to flight totals."""
    return (
        conflicts.filter(F.col("li_code").isNotNull())
        .groupBy("li_code")
        .agg(
            F.count_if(is_within_flight()).alias("n_within"),
            F.count_if(is_cross_flight()).alias("n_cross"),
            F.count_if(F.col("li_code_2").isNull()).alias("n_partnerless"),
        )
        .withColumn(
            "fallback_allowed", (F.col("n_within") > 0) & (F.col("n_cross") == 0)
        )
    )


def find_blocked_periods(conflicts: DataFrame) -> DataFrame:
    """Find the contiguous periods in which conflicts block a line item's creative-level reporting."""
    line_item_conflicts = conflicts.filter(F.col("li_code").isNotNull()).withColumn(
        "n_conflicts", F.lit(1)
    )
    return merge_ranges(line_item_conflicts, ["li_code"], ["n_conflicts"])


def _find_overlapping_bookings(bookings: DataFrame) -> DataFrame:
    """Join each booking to those of the same placement that contain its start date, including itself.

    Two ranges overlap if and only if one contains the other's start date, so the self-join finds all
    overlaps without generating any other pairs. The output dates are those of the overlap, each line
    item pair appears in both orders, and the later booking's other columns have a ``_later`` suffix.
    """
    later = bookings.withColumnsRenamed(
        {
            name: f"{name}_later"
            for name in bookings.columns
            if name not in PLACEMENT_KEY
        }
    )
    pairs = join_date_ranges(
        later, bookings, PLACEMENT_KEY, day="date_start_later"
    ).withColumns(
        {
            "date_start": F.col("date_start_later"),
            "date_end": F.least("date_end", "date_end_later"),
        }
    )
    symmetric_codes = F.stack(
        F.lit(2), "li_code", "li_code_later", "li_code_later", "li_code"
    ).alias(*LINE_ITEM_PAIR_KEY)
    return pairs.select(
        symmetric_codes, *pairs.drop("li_code", "li_code_later").columns
    )


def detect_conflicts(maps: DataFrame) -> DataFrame:
    """Derive the conflict register from the mappings: one row per line item pair, vendor and overlap.

    Mappings that differ only by creative are grouped into one booking before the self-join. No
    collected set is larger than an array in the result.
    """
    bookings = (
        mappings.filter_active(maps)
        .filter(F.col("date_start") <= F.col("date_end"))
        .groupBy(*PLACEMENT_KEY, "li_code", "date_start", "date_end")
        .agg(F.collect_set("creative_rtb_id").alias("creatives"))
    )
    creatives = F.array_union("creatives", "creatives_later")
    return (
        _find_overlapping_bookings(bookings)
        .filter(is_cross_flight() | (F.array_size(creatives) > 1))
        .withColumn("creative", F.explode(creatives))
        .groupBy(*LINE_ITEM_PAIR_KEY, "vendor", "date_start", "date_end")
        .agg(
            F.sort_array(F.collect_set("creative")).alias("creative_ids"),
            F.sort_array(F.collect_set("vendor_id")).alias("vendor_ids"),
        )
    )


def rebuild_register(warehouse: Warehouse) -> DataFrame:
    """Overwrite the warehouse's conflict register with the conflicts detected in its mappings."""
    register = warehouse.table(CONFLICTS)
    register.replace(detect_conflicts(warehouse.read(MAPS)))
    return register.read()


def _find_actual_conflicts(maps: DataFrame) -> DataFrame:
    """Find the periods in which a placement is mapped to two line items, or to two creatives of one line item.

    Ranges are merged first and creative overlaps are found by counting, so only line items need a self-join.
    """
    booking_key = [*PLACEMENT_KEY, "li_code"]
    active_maps = mappings.filter_active(maps)
    cross_flight = _find_overlapping_bookings(
        merge_ranges(active_maps, booking_key)
    ).filter(is_cross_flight())
    within_flight = compute_coverage(
        merge_ranges(active_maps, [*booking_key, "creative_rtb_id"]), booking_key
    ).filter(F.col("n_ranges") > 1)
    return cross_flight.unionByName(
        within_flight.withColumn("li_code_2", F.col("li_code")),
        allowMissingColumns=True,
    )


def compare_register(
    maps: DataFrame, conflicts: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count conflict days per ordered line item pair found in the mappings only, the register only, or both.

    Uses a sweep line: each range, regardless of length, emits +1 at its start and -1 the day after its
    end. A pair's state is constant between events, so calendar days are counted one interval at a time.
    """
    range_cols = [*LINE_ITEM_PAIR_KEY, "date_start", "date_end"]
    actual = _find_actual_conflicts(maps).select(*range_cols, F.lit(1).alias("real"))
    ranges = actual.union(conflicts.select(*range_cols, F.lit(0)).dropna()).filter(
        F.col("date_start") <= F.col("date_end")
    )
    boundaries = F.arrays_zip(
        F.array("date_start", F.date_add("date_end", 1)), F.lit([1, -1])
    )
    events = with_calendar_rank(
        ranges.select(
            *LINE_ITEM_PAIR_KEY, "real", F.inline(boundaries).alias("day", "step")
        ),
        "day",
        calendar,
    )

    pair_window = Window.partitionBy(*LINE_ITEM_PAIR_KEY).orderBy("rank")
    is_actual = F.col("is_real")
    is_registered = F.col("is_listed")
    n_days = F.col("days")
    conditions = {
        "n_confirmed": is_actual & is_registered,
        "n_unlisted": ~is_registered,
        "n_outdated": ~is_actual,
    }
    return (
        events.groupBy(*LINE_ITEM_PAIR_KEY, "rank")
        .agg(
            F.expr("sum(step * real) AS real_step"),
            F.expr("sum(step * (1 - real)) AS listed_step"),
        )
        .select(
            *LINE_ITEM_PAIR_KEY,
            (F.lead("rank").over(pair_window) - F.col("rank")).alias("days"),
            (F.sum("real_step").over(pair_window) > 0).alias("is_real"),
            (F.sum("listed_step").over(pair_window) > 0).alias("is_listed"),
        )
        .filter(is_actual | is_registered)
        .groupBy(LINE_ITEM_PAIR_KEY)
        .agg(
            *(
                F.sum(F.when(condition, n_days).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def find_conflict_clusters(conflicts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Group line items into connected components of the cross-flight conflict graph."""
    components = connected_components(
        conflicts.filter(is_cross_flight()).select(LINE_ITEM_PAIR_KEY), scratch
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_code"), F.count("*").alias("cluster_size")
    )
    return join_lookup(components, clusters, ["component"]).select(
        F.col("node").alias("li_code"), "cluster_code", "cluster_size"
    )
