"""Derive each line item's daily attribution outcome from the mapping conflicts table.

A conflict applies only to its ``li_code``. It is *within-flight* if ``li_code_2`` is the same
code, *cross-flight* if it is a different code, and *partnerless* if it is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Attribution outcomes for a fact, ordered from best to worst.
CREATIVE = "creative"
FALLBACK = "fallback"
OFF_CALENDAR = "off_calendar"
VETOED = "vetoed"
CONFLICT = "conflict"
UNMAPPED = "unmapped"
NO_METADATA = "no_metadata"
OUTCOMES = (CREATIVE, FALLBACK, OFF_CALENDAR, VETOED, CONFLICT, UNMAPPED, NO_METADATA)


def is_within_flight() -> Column:
    return F.coalesce(F.col("li_code") == F.col("li_code_2"), F.lit(False))


def is_cross_flight() -> Column:
    return F.coalesce(F.col("li_code") != F.col("li_code_2"), F.lit(False))


def build_conflict_timeline(conflicts: DataFrame) -> DataFrame:
    """Split the timeline of each line item that has conflicts into periods with a single ``outcome``.

    * ``creative``: no conflict covers the period, so delivery is reported per creative.
    * ``fallback``: a within-flight conflict covers it, so only the flight total is reported.
    * ``vetoed``: a within-flight conflict covers it, but the line item has a cross-flight conflict on any date.
    * ``conflict``: only cross-flight or partnerless conflicts cover it.

    ``period_start`` and ``period_end`` are inclusive, and null when unbounded. Conflicts are
    aggregated into one delta per boundary date, so a line item's period count depends on its
    distinct start and end dates rather than on its number of conflicts.
    """
    is_valid_range = F.col("date_start") <= F.col("date_end")
    # Every line item gets a null boundary that sorts first; the +1 and -1 of an empty range cancel out there.
    boundaries = F.array(
        F.lit(None),
        F.when(is_valid_range, F.col("date_start")),
        F.when(is_valid_range, F.date_add("date_end", 1)),
    )
    deltas = (
        conflicts.filter(F.col("li_code").isNotNull())
        .select(
            "li_code",
            "li_code_2",
            F.inline(F.arrays_zip(boundaries, F.lit([0, 1, -1]))).alias(
                "period_start", "step"
            ),
        )
        .groupBy("li_code", "period_start")
        .agg(
            F.sum("step").alias("any_step"),
            F.sum(F.col("step") * is_within_flight().cast("int")).alias("within_step"),
            F.max(is_cross_flight()).alias("has_cross"),
        )
    )
    ordered_window = Window.partitionBy("li_code").orderBy("period_start")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    outcome = (
        F.when(F.sum("any_step").over(cumulative_window) == 0, CREATIVE)
        .when(F.sum("within_step").over(cumulative_window) == 0, CONFLICT)
        .when(F.max("has_cross").over(cumulative_window), VETOED)
        .otherwise(FALLBACK)
    )
    period_end = F.date_sub(F.lead("period_start").over(ordered_window), 1)
    return deltas.select(
        "li_code",
        "period_start",
        period_end.alias("period_end"),
        outcome.alias("outcome"),
    )
