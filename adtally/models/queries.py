"""Named queries that fit a model on a folder of tables and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.models import forecast, suggestions, weekdays
from adtally.models.click_rate import ClickRateModel
from adtally.schemas import FACTS, MAPS
from adtally.sources.folder import read_table, read_tables
from adtally.sources.scratch import ScratchDir


def click_rate_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 6, 1)
) -> DataFrame:
    """Train on facts before ``first_day`` and predict click rates from that day onwards."""
    facts = read_table(spark, data_dir, FACTS)
    model = ClickRateModel.fit(
        facts.filter(F.col("date") < first_day), ScratchDir(spark)
    )
    holdout = facts.filter((F.col("date") >= first_day) & (F.col("impressions") > 0))
    return model.predict(holdout).select(*FACTS.key, "click_rate")


def placement_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2025, 6, 23)
) -> DataFrame:
    """Forecast each active placement's daily impressions for the week after ``last_day``."""
    return forecast.forecast_next_week(read_table(spark, data_dir, FACTS), last_day)


def weekday_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group placements into four clusters by weekly delivery pattern."""
    return weekdays.cluster_placements(
        read_table(spark, data_dir, FACTS), ScratchDir(spark)
    )


def suggest_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely line item for each unmapped placement."""
    return suggestions.suggest_mappings(
        *read_tables(spark, data_dir, FACTS, MAPS), ScratchDir(spark)
    )
