"""Delivery and cost per flight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import sum_measures_or_zero, safe_divide, total
from adtally.functions.times import month_start
from adtally.operators import mappings
from adtally.operators.attribution import (
    AttributionInputs,
    attribute_delivery,
    creative_id,
    has_creative,
)
from adtally.operators.joins import join_date_ranges, join_lookup
from adtally.operators.ranges import fill_missing_days
from adtally.operators.reconcile import is_owned, exclude_deleted
from adtally.schemas import MEASURES
from adtally.sources.scratch import ScratchDir


def totals(report: DataFrame) -> DataFrame:
    """Aggregate lifetime delivery per flight and provider, with a subtotal of impressions that have no creative."""
    return (
        exclude_deleted(report)
        .groupBy("flight_id", "provider")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("n_days"),
            F.count_distinct("creative_id").alias("n_creatives"),
            *sum_measures_or_zero(),
            total(F.when(F.col("creative_id").isNull(), F.col("impressions"))).alias(
                "fallback_impressions"
            ),
        )
        .withColumn("click_rate", safe_divide(F.col("clicks"), F.col("impressions")))
    )


def compute_daily_trend(report: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per flight. The windows run over daily totals, one row per day."""
    daily_totals = (
        exclude_deleted(report)
        .filter(is_owned())
        .groupBy("flight_id", "date")
        .agg(*sum_measures_or_zero())
    )
    date_window = Window.partitionBy("flight_id").orderBy("date")
    running_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    window_7d = date_window.rowsBetween(-6, 0)
    return (
        fill_missing_days(daily_totals, ["flight_id"])
        .fillna(0)
        .select(
            "*",
            F.sum("impressions").over(running_window).alias("running_impressions"),
            F.sum("impressions").over(window_7d).alias("impressions_7d"),
            F.sum("clicks").over(window_7d).alias("clicks_7d"),
        )
        .withColumn(
            "click_rate_7d", safe_divide(F.col("clicks_7d"), F.col("impressions_7d"))
        )
        .drop("clicks_7d")
    )


def top_creatives(report: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each flight's top creatives by clicks, breaking ties by fewest impressions.

    Spark limits each task's rows to the ``top_n`` per flight before shuffling them for the window.
    """
    rank_window = Window.partitionBy("flight_id").orderBy(
        F.desc("clicks"), "impressions", "creative_id"
    )
    return (
        exclude_deleted(report)
        .filter(is_owned() & F.col("creative_id").isNotNull())
        .groupBy("flight_id", "creative_id")
        .agg(*sum_measures_or_zero())
        .select(
            "flight_id",
            F.row_number().over(rank_window).alias("place"),
            "creative_id",
            *MEASURES,
        )
        .filter(F.col("place") <= top_n)
    )


def compute_monthly_spend(facts: DataFrame, maps: DataFrame) -> DataFrame:
    """Compute monthly media cost per flight. Facts mapped to zero or multiple flights get a null ``flight_id``.

    CPM is priced per thousand impressions and CPC per click; other cost structures are unpriced.
    Billable units are summed as integers for each rate, so corrections cancel exactly.
    """
    cost_structure = F.translate(F.trim("placement_cost_structure"), "cpm", "CPM")
    billable_milliunits = F.when(
        cost_structure == "CPM", F.zeroifnull("impressions").cast("bigint")
    ).when(cost_structure == "CPC", F.zeroifnull("clicks").cast("bigint") * 1000)
    daily_units = (
        facts.withColumn("thousandths", billable_milliunits)
        .groupBy("placement_id", "date", F.col("placement_rate").alias("rate"))
        .agg(
            F.count("*").alias("n_facts"),
            F.count_if(F.col("thousandths").isNull()).alias("n_unpriced"),
            total("thousandths").alias("thousandths"),
        )
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_facts", "n_unpriced")]
    return (
        join_date_ranges(
            daily_units,
            mappings.get_single_flight_periods(maps),
            ["placement_id"],
            "left",
        )
        .groupBy("flight_id", month_start(), "rate")
        .agg(*count_aggs, F.sum("thousandths").alias("thousandths"))
        .groupBy("flight_id", "month_start")
        .agg(
            *count_aggs,
            F.sum(F.col("rate").cast("double") * F.col("thousandths") / 1000).alias(
                "spend"
            ),
        )
    )


def allocate_flight_totals(inputs: AttributionInputs, scratch: ScratchDir) -> DataFrame:
    """Estimate creative-level impressions on the days that only have a flight total.

    The total is allocated pro rata across the line item's creatives mapped on that day. A creative's weight
    is its impressions on conflict-free days plus one, so a creative with no impressions still gets a share.
    """
    # Compute flight totals per day and time zone, and lifetime creative totals, in a single pass.
    fallback_keys = [
        F.when(~has_creative(), F.col(name)).alias(name)
        for name in ("date", "time_zone")
    ]
    impression_totals = scratch.save(
        attribute_delivery(inputs)
        .groupBy("li_code", "creative_rtb_id", *fallback_keys)
        .agg(F.sum("impressions").alias("impressions"))
    )
    flight_totals = impression_totals.filter(~has_creative()).drop("creative_rtb_id")
    creative_totals = impression_totals.filter(has_creative()).select(
        "li_code", "creative_rtb_id", F.col("impressions").alias("delivered")
    )

    day_key = ["li_code", "date"]
    active_maps = mappings.filter_active(inputs.maps).select(
        "li_code", "creative_rtb_id", "date_start", "date_end"
    )
    candidates = join_date_ranges(
        flight_totals.select(day_key).distinct(), active_maps, ["li_code"]
    )
    weights = join_lookup(
        candidates.select(*day_key, "creative_rtb_id").distinct(),
        creative_totals,
        ["li_code", "creative_rtb_id"],
        "left",
    ).withColumn("weight", F.greatest("delivered", F.lit(0)) + 1)
    totals_to_allocate = flight_totals.join(
        weights.groupBy(day_key).agg(F.sum("weight").alias("total_weight")), day_key
    )
    share = F.col("weight") / F.col("total_weight")
    return join_lookup(weights, totals_to_allocate, day_key).select(
        "date",
        "li_code",
        "time_zone",
        creative_id(),
        share.alias("share"),
        (share * F.col("impressions")).alias("impressions"),
    )
