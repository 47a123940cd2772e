"""Data quality checks for the stored report: duplicate keys, drift and double-counted delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import safe_divide, total
from adtally.operators.joins import join_lookup
from adtally.operators.reconcile import is_owned, exclude_deleted, repeated_keys
from adtally.schemas import MEASURES, REPORT

DRIFT_CLASSES = ("repeated", "missing", "stale", "same", "changed")


def _union_stored_and_expected(stored: DataFrame, expected: DataFrame) -> DataFrame:
    return stored.withColumn("source", F.lit("stored")).unionByName(
        expected.withColumn("source", F.lit("expected"))
    )


def key_violations(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Find duplicate keys within the stored rows and, separately, within the expected rows."""
    return repeated_keys(
        _union_stored_and_expected(stored, expected), ("source", *REPORT.key)
    )


def summarize_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count the duplicate, missing, stale, unchanged and changed keys per flight."""
    is_stored = F.col("source") == "stored"
    # For a key with one row on each side, a measure matches if both values are null or both are non-null and equal.
    measure_matches = [
        (F.count(name) != 1) & F.min(name).eqNullSafe(F.max(name)) for name in MEASURES
    ]
    n_stored = F.count_if(is_stored)
    n_expected = F.count_if(~is_stored)
    drift_class = (
        F.when(F.greatest(n_stored, n_expected) > 1, "repeated")
        .when(n_stored == 0, "missing")
        .when(n_expected == 0, "stale")
        .when(F.least(*measure_matches), "same")
        .otherwise("changed")
    )
    return (
        _union_stored_and_expected(exclude_deleted(stored).filter(is_owned()), expected)
        .groupBy("date", "flight_id", "creative_id", "time_zone")
        .agg(drift_class.alias("drift"))
        .groupBy("flight_id")
        .agg(
            *(
                F.count_if(F.col("drift") == name).alias(f"n_{name}")
                for name in DRIFT_CLASSES
            )
        )
    )


def find_mixed_grain_days(report: DataFrame) -> DataFrame:
    """Find days that have non-deleted rows at both flight and creative grain."""
    group_keys = ["date", "flight_id", "provider", "time_zone"]
    is_total = F.col("creative_id").isNull()
    return (
        exclude_deleted(report)
        .groupBy(group_keys)
        .agg(
            F.count_distinct("creative_id").alias("n_creatives"),
            total(F.when(is_total, F.col("impressions"))).alias("flight_impressions"),
            total(F.when(~is_total, F.col("impressions"))).alias(
                "creative_impressions"
            ),
            F.max(is_total).alias("has_total"),
        )
        .filter(F.col("has_total") & (F.col("n_creatives") > 0))
        .drop("has_total")
    )


def provider_overlap(report: DataFrame) -> DataFrame:
    """Compare each backfilled provider's impressions with the main provider's, per flight, on overlapping days."""
    daily_totals = (
        exclude_deleted(report)
        .groupBy("flight_id", "date", "provider")
        .agg(total("impressions").alias("impressions"))
    )
    main_totals = daily_totals.filter(is_owned()).select(
        "flight_id", "date", F.col("impressions").alias("main")
    )
    return (
        join_lookup(
            daily_totals.filter(~is_owned()), main_totals, ["flight_id", "date"]
        )
        .groupBy("flight_id", "provider")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("impressions").alias("provider_impressions"),
            F.sum("main").alias("main_impressions"),
        )
        .withColumn(
            "ratio",
            safe_divide(F.col("provider_impressions"), F.col("main_impressions")),
        )
    )
