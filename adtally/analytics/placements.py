"""Raw delivery per placement, campaign and site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import sum_measures_or_zero, safe_divide, total
from adtally.functions.times import month_start

BASELINE_DAYS = 28
MIN_BASELINE_TOTALS = 7
SPIKE_FACTOR = 5
DROP_FACTOR = 10


def aggregate_daily_impressions(facts: DataFrame) -> DataFrame:
    """Sum impressions per placement and day, omitting days whose impressions are all null."""
    non_null_facts = facts.filter(F.col("impressions").isNotNull())
    return non_null_facts.groupBy("placement_id", "date").agg(
        F.sum("impressions").alias("impressions")
    )


def build_monthly_rollup(facts: DataFrame) -> DataFrame:
    """Roll up monthly delivery by advertiser, campaign and site; ``depth`` is how many of these a row is grouped by."""
    dimensions = ["advertiser_id", "campaign_id", "site_keyname"]
    placement_totals = facts.groupBy(month_start(), *dimensions, "placement_id").agg(
        F.count("*").alias("n_facts"), *sum_measures_or_zero()
    )
    grouping_sets = [
        ["month_start", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    return (
        placement_totals.groupingSets(grouping_sets, "month_start", *dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("n_facts").alias("n_facts"),
            F.count_distinct("placement_id").alias("n_placements"),
            *sum_measures_or_zero(),
        )
        .select(
            "month_start",
            "depth",
            *dimensions,
            "n_facts",
            "n_placements",
            "impressions",
            "clicks",
        )
    )


def compute_pacing(facts: DataFrame) -> DataFrame:
    """Compare each placement's delivery with its latest booking, prorated by elapsed time.

    A ``pace`` of 1 is on schedule. Elapsed time is measured as of the latest date across all facts.
    """
    booking = F.struct(
        "date",
        "ad_id",
        "campaign_id",
        F.col("placement_total_booked_units").alias("units"),
        F.col("placement_start_date").alias("start"),
        F.col("placement_end_date").alias("end"),
    )
    daily_totals = facts.groupBy("placement_id", "date").agg(
        total("impressions").alias("impressions"), F.max(booking).alias("booking")
    )
    date_window = Window.partitionBy("placement_id").orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    units = F.col("booked_units")
    start = F.col("start")
    end = F.col("end")
    placements = (
        daily_totals.withColumns(
            {
                "running": F.sum("impressions").over(date_window),
                "booking": F.last("booking").over(full_window),
            }
        )
        .select(
            "*",
            F.col("booking.units").alias("booked_units"),
            "booking.start",
            "booking.end",
        )
        .groupBy("placement_id", "booked_units", "start", "end")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.min(
                F.when((units > 0) & (F.col("running") >= units), F.col("date"))
            ).alias("filled_on"),
        )
    )
    as_of_date = facts.agg(F.max("date")).scalar()
    elapsed_fraction = safe_divide(
        F.greatest(F.datediff(F.least(end, as_of_date), start) + 1, F.lit(0)),
        F.datediff(end, start) + 1,
    )
    return placements.withColumn(
        "pace", safe_divide(F.col("impressions"), units * elapsed_fraction)
    ).drop("start", "end")


def detect_anomalies(facts: DataFrame) -> DataFrame:
    """Find placement days whose impressions spike or drop relative to the median of the previous four weeks.

    The window runs over daily totals, so it never holds more than ``BASELINE_DAYS`` values.
    """
    baseline_window = (
        Window.partitionBy("placement_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    history = F.col("history")
    history_size = F.array_size(history)
    median = (
        F.get(history, F.shiftright(history_size - 1, 1))
        + F.get(history, F.shiftright(history_size, 1))
    ) / 2
    impressions = F.col("impressions")
    baseline = F.col("baseline")
    anomaly_kind = F.when(impressions > baseline * SPIKE_FACTOR, "spike").when(
        impressions * DROP_FACTOR < baseline, "drop"
    )
    return (
        aggregate_daily_impressions(facts)
        .withColumn(
            "history", F.sort_array(F.collect_list("impressions").over(baseline_window))
        )
        .withColumn(
            "baseline",
            F.explode(F.array(F.when(history_size >= MIN_BASELINE_TOTALS, median))),
        )
        .select(
            "placement_id",
            "date",
            "impressions",
            "baseline",
            anomaly_kind.alias("kind"),
        )
        .filter((baseline > 0) & F.col("kind").isNotNull())
    )
