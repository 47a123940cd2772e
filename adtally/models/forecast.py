"""Forecast next week's daily impressions per placement as a recent level plus weekly seasonality, on a log scale."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.models.features import get_delivery_days

# Half-lives of the exponential decay weights, which are applied to the full history.
LEVEL_HALF_LIFE_DAYS = 3
PATTERN_HALF_LIFE_DAYS = 56

# Prior strengths in days. Shrinking effects towards zero stabilizes estimates for placements with little history.
WEEKEND_PRIOR_DAYS = 0.3
WEEKDAY_PRIOR_DAYS = 0.7


def forecast_next_week(facts: DataFrame, last_day: date) -> DataFrame:
    """Forecast the seven days after ``last_day`` for each placement that delivered in the week ending on that day.

    Later facts are ignored. Each placement is aggregated to one row per weekday before any window function runs.
    """
    history = facts.filter(F.col("date") <= last_day)
    age = F.datediff(F.lit(last_day), "date")
    log_impressions = F.log1p("impressions")
    level_weight = F.pow(0.5, age / LEVEL_HALF_LIFE_DAYS)
    pattern_weight = F.pow(0.5, age / PATTERN_HALF_LIFE_DAYS)
    weekday_stats = (
        get_delivery_days(history)
        .groupBy("placement_id", "weekday", (F.col("weekday") >= 5).alias("is_weekend"))
        .agg(
            F.sum(pattern_weight).alias("days"),
            F.sum(pattern_weight * log_impressions).alias("size"),
            F.sum(level_weight).alias("recency"),
            F.sum(level_weight * log_impressions).alias("recent_size"),
            F.min(age).alias("age"),
        )
    )

    placement_window = Window.partitionBy("placement_id")
    day_type_window = Window.partitionBy("placement_id", "is_weekend")
    days = F.col("days")
    residual = F.col("excess")
    shared_effect = F.col("shared_effect")
    mean_log_impressions = F.sum("size").over(placement_window) / F.sum(days).over(
        placement_window
    )
    effects = (
        weekday_stats.withColumn("excess", F.col("size") - days * mean_log_impressions)
        .withColumn(
            "shared_effect",
            F.sum(residual).over(day_type_window)
            / (F.sum(days).over(day_type_window) + WEEKEND_PRIOR_DAYS),
        )
        .withColumn(
            "effect",
            shared_effect
            + (residual - days * shared_effect) / (days + WEEKDAY_PRIOR_DAYS),
        )
    )
    fitted = (
        effects.groupBy("placement_id")
        .agg(
            (
                F.sum(F.col("recent_size") - F.col("recency") * F.col("effect"))
                / F.sum("recency")
            ).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "effect"))).alias(
                "effects"
            ),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") < 7)
    )

    forecast_dates = F.sequence(
        F.lit(last_day + timedelta(1)), F.lit(last_day + timedelta(7))
    )
    effect = F.coalesce(F.try_element_at("effects", F.weekday("date")), F.lit(0.0))
    forecast = F.greatest(F.expm1(F.col("level") + effect), F.lit(0.0))
    return fitted.withColumn("date", F.explode(forecast_dates)).select(
        "placement_id", "date", forecast.alias("impressions")
    )
