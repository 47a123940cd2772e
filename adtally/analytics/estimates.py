"""Distinct counts, quantiles and hot keys, computed from mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import millis_between, month_start
from adtally.operators.triggers import explode_batches

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)

HOT_KEY_COLUMNS = ("placement_id", "campaign_id", "import_record_id", "site_keyname")


def _percentile_columns(col_name: str, suffix: str = "") -> list[Column]:
    values = F.percentile_approx(
        col_name, [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return [
        values[i].cast("bigint").alias(f"p{percentile}{suffix}")
        for i, percentile in enumerate(PERCENTILES)
    ]


def estimate_active_inventory(facts: DataFrame) -> DataFrame:
    """Estimate the distinct placements and ads with impressions per site, by month and overall.

    The overall row has a null month. It merges the monthly HLL sketches, so the facts are scanned once.
    """
    columns_by_alias = {"n_placements": "placement_id", "n_ads": "ad_id"}
    return (
        facts.filter(F.col("impressions") > 0)
        .groupBy("site_keyname", month_start())
        .agg(
            F.count("*").alias("n_facts"),
            *(
                F.hll_sketch_agg(column, HLL_LG_CONFIG_K).alias(name)
                for name, column in columns_by_alias.items()
            ),
        )
        .groupingSets(
            [["site_keyname", "month_start"], ["site_keyname"]],
            "site_keyname",
            "month_start",
        )
        .agg(
            F.sum("n_facts").alias("n_facts"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in columns_by_alias
            ),
        )
    )


def estimate_impression_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate percentiles of daily impressions per ad for each site."""
    non_null_facts = facts.filter(F.col("impressions").isNotNull())
    return non_null_facts.groupBy("site_keyname").agg(
        F.count("*").alias("n_facts"), *_percentile_columns("impressions")
    )


def estimate_trigger_lag(batches: DataFrame) -> DataFrame:
    """Estimate daily percentiles of consumer lag, in milliseconds from stream arrival to receipt."""
    return (
        explode_batches(batches)
        .filter(F.col("arrived_at").isNotNull())
        .withColumn("lag", millis_between("arrived_at", "received_at"))
        .groupBy(F.col("received_at").cast("date").alias("received_date"))
        .agg(
            F.count("*").alias("n_records"),
            F.max("lag").alias("max_ms"),
            *_percentile_columns("lag", "_ms"),
        )
    )


def find_hot_keys(facts: DataFrame, threshold_divisor: int = 100) -> DataFrame:
    """Find the placements, campaigns, imports and sites with at least ``1 / threshold_divisor`` of all facts.

    The counts are exact. Map-side partial aggregation keeps the shuffle small.
    """
    grouping_flags = {name: F.grouping(name) == 0 for name in HOT_KEY_COLUMNS}
    return (
        facts.groupingSets([[name] for name in HOT_KEY_COLUMNS], *HOT_KEY_COLUMNS)
        .agg(
            F.coalesce(
                *(
                    F.when(is_grouped, name)
                    for name, is_grouped in grouping_flags.items()
                )
            ).alias("key_name"),
            F.count("*").alias("n_facts"),
        )
        .filter(
            F.col("n_facts") * threshold_divisor >= facts.agg(F.count("*")).scalar()
        )
        .select(
            "key_name",
            F.coalesce(*(F.col(name).cast("string") for name in HOT_KEY_COLUMNS)).alias(
                "key_value"
            ),
            "n_facts",
        )
    )
