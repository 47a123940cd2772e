"""Validate, deduplicate and upsert late-arriving and corrected facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.joins import split_by_bloom_filter
from adtally.schemas import FACTS, MEASURES

# The non-nullable columns of the fact table.
REQUIRED_COLUMNS = (
    "import_record_id",
    "advertiser",
    "advertiser_id",
    "campaign",
    "campaign_id",
    "placement_id",
    "placement_rate",
    "ad_id",
    "site_keyname",
    "date",
)

# The version of a fact that sorts highest on these columns takes precedence; nulls sort lowest.
PRECEDENCE_COLUMNS = ("import_record_id", *MEASURES)


def _missing_columns() -> Column:
    return F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )


def filter_complete_rows(late_facts: DataFrame) -> DataFrame:
    """Return the rows with no nulls in the required columns."""
    return late_facts.dropna(subset=list(REQUIRED_COLUMNS))


def filter_incomplete_rows(late_facts: DataFrame) -> DataFrame:
    """Return the rows with nulls in required columns, listing those columns in ``missing_columns``."""
    return late_facts.withColumn("missing_columns", _missing_columns()).filter(
        F.col("missing_columns") != ""
    )


def deduplicate_facts(versions: DataFrame) -> DataFrame:
    """Keep the highest-precedence row per fact key. The remaining columns break ties deterministically."""
    tiebreakers = [
        name
        for name in versions.columns
        if name not in (*FACTS.key, *PRECEDENCE_COLUMNS)
    ]
    deduplicated = versions.groupBy(*FACTS.key).agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS, *tiebreakers)).alias("best")
    )
    return deduplicated.select(*FACTS.key, "best.*").select(versions.columns)


def select_winning_corrections(facts: DataFrame, late_facts: DataFrame) -> DataFrame:
    """Return late rows that are new or supersede an existing fact, whose precedence columns are in ``former``."""
    candidates, _ = split_by_bloom_filter(facts, late_facts.select(*FACTS.key))
    existing = candidates.select(
        *FACTS.key, F.struct(*PRECEDENCE_COLUMNS).alias("former")
    )
    joined = deduplicate_facts(late_facts).join(existing, list(FACTS.key), "left")
    return joined.filter(
        F.col("former").isNull() | (F.struct(*PRECEDENCE_COLUMNS) > F.col("former"))
    )


def apply_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections, replacing the whole existing row only if the correction has higher precedence.

    Facts without a matching correction bypass the shuffle, and unused columns are never read.
    """
    candidates, unaffected = split_by_bloom_filter(
        facts, corrections.select(*FACTS.key)
    )
    versions = candidates.withColumn("is_late", F.lit(False)).unionByName(
        corrections.withColumn("is_late", F.lit(True))
    )
    rank = F.row_number().over(
        Window.partitionBy(*FACTS.key).orderBy(
            *map(F.desc, PRECEDENCE_COLUMNS), "is_late"
        )
    )
    return unaffected.union(
        versions.withColumn("place", rank)
        .filter(F.col("place") == 1)
        .select(facts.columns)
    )
