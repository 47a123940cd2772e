"""Operations on mappings, which assign a placement to a line item and a creative for a date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import extract_flight_id, parse_placement_id
from adtally.operators.conflicts import CREATIVE, FALLBACK, build_conflict_timeline
from adtally.operators.joins import join_date_ranges, join_lookup
from adtally.operators.ranges import (
    expand_to_calendar_days,
    compute_coverage,
    merge_ranges,
)
from adtally.schemas import MAPS


def filter_active(maps: DataFrame) -> DataFrame:
    """Return the mappings where ``is_deleted`` is false; nulls are excluded."""
    return maps.filter(~F.col("is_deleted"))


def with_placement_id(maps: DataFrame) -> DataFrame:
    """Replace ``vendor_id`` with the ``placement_id`` parsed from it, dropping rows that fail to parse."""
    parsed = maps.withColumn("placement_id", parse_placement_id()).drop("vendor_id")
    return parsed.filter(F.col("placement_id").isNotNull())


def build_mapping_periods(maps: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Split each active mapping's date range into periods with a single ``outcome``.

    Resolving conflicts on the mappings avoids joining the facts to the conflicts table. A line item has
    a period for each date on which a conflict starts or ends, so the join is salted across several tasks.
    """
    mappings = filter_active(maps).select(*MAPS.key)
    return (
        join_lookup(
            mappings,
            build_conflict_timeline(conflicts),
            ["li_code"],
            "left",
            salt_by=MAPS.key,
        )
        .withColumns(
            {
                "date_start": F.greatest("date_start", "period_start"),
                "date_end": F.least("date_end", "period_end"),
                "outcome": F.coalesce("outcome", F.lit(CREATIVE)),
            }
        )
        .filter(F.col("date_start") <= F.col("date_end"))
        .drop("period_start", "period_end")
    )


def get_fallback_days(periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the calendar days on which a placement counts towards a line item's total.

    It counts once per vendor, regardless of how many of the line item's creatives map to it.
    """
    ranges = periods.filter(F.col("outcome") == FALLBACK).drop(
        "outcome", "creative_rtb_id"
    )
    return expand_to_calendar_days(ranges, calendar).distinct()


def claims(
    maps: DataFrame, conflicts: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    """Return every attribution of a placement's delivery to the report, as date ranges.

    A claim with a null ``creative_rtb_id`` counts towards the flight's total instead of a creative's row.
    These flight-level claims are omitted when ``calendar`` is None.
    """
    periods = build_mapping_periods(maps, conflicts)
    per_creative = periods.filter(F.col("outcome") == CREATIVE).drop("outcome")
    if calendar is None:
        return with_placement_id(per_creative)
    per_flight = (
        get_fallback_days(periods, calendar)
        .withColumns({"date_start": F.col("date"), "date_end": F.col("date")})
        .drop("date")
    )
    return with_placement_id(
        per_creative.unionByName(per_flight, allowMissingColumns=True)
    )


def _get_flight_ranges(maps: DataFrame) -> DataFrame:
    return with_placement_id(filter_active(maps)).select(
        "placement_id", "date_start", "date_end", extract_flight_id().alias("flight_id")
    )


def with_covering_flights(
    df: DataFrame, maps: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``flight_id`` of each active mapping that covers a row's placement and date."""
    return join_date_ranges(df, _get_flight_ranges(maps), ["placement_id"], how).drop(
        "date_start", "date_end"
    )


def get_single_flight_periods(maps: DataFrame) -> DataFrame:
    """Return the non-overlapping periods in which all of a placement's active mappings have the same flight."""
    flight_ranges = merge_ranges(
        _get_flight_ranges(maps), ["placement_id", "flight_id"]
    )
    exclusive_periods = (
        compute_coverage(flight_ranges, ["placement_id"])
        .filter(F.col("n_ranges") == 1)
        .drop("n_ranges")
    )
    flight_lookup = flight_ranges.withColumnsRenamed(
        {"date_start": "since", "date_end": "until"}
    )
    joined = join_date_ranges(
        exclusive_periods,
        flight_lookup,
        ["placement_id"],
        day="date_start",
        span=("since", "until"),
    )
    return joined.select(flight_ranges.columns)


def filter_to_shared_flights(
    df: DataFrame, maps: DataFrame, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose ``li_code`` shares its flight with another code, adding ``flight_id``.

    Only these flights can produce duplicate report keys.
    """
    shared_flights = (
        filter_active(maps)
        .groupBy(extract_flight_id().alias("flight_id"))
        .agg((F.min("li_code") != F.max("li_code")).alias("is_shared"))
        .filter("is_shared")
        .select("flight_id")
    )
    return join_lookup(
        df.withColumn("flight_id", extract_flight_id()),
        shared_flights,
        ["flight_id"],
        "left_semi",
        salt_by,
    )


def get_shared_flight_codes(maps: DataFrame) -> DataFrame:
    """Return one active row per code that shares its flight: the minimal ``maps`` for ``filter_to_shared_flights``."""
    codes = filter_active(maps).select("li_code", "is_deleted").distinct()
    return filter_to_shared_flights(codes, codes).select(codes.columns)


def apply_edits(maps: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the edit with the highest ``edit_id`` for each mapping key."""
    value_columns = [name for name in MAPS.columns if name not in MAPS.key]
    latest = edits.groupBy(*MAPS.key).agg(
        *(F.max_by(name, "edit_id").alias(name) for name in value_columns)
    )
    return maps.join(latest, list(MAPS.key), "left_anti").unionByName(latest)
