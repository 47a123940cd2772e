"""Named analytics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import estimates, flights, placements
from adtally.plans.inputs import read_inputs
from adtally.schemas import FACTS, MAPS, REPORT, TRIGGER_BATCHES
from adtally.sources.folder import read_table, read_tables
from adtally.sources.scratch import ScratchDir


def flight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime delivery and click-through rate per flight and provider."""
    return flights.totals(read_table(spark, data_dir, REPORT))


def flight_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per flight, with running and rolling seven-day totals."""
    return flights.compute_daily_trend(read_table(spark, data_dir, REPORT))


def top_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three creatives by clicks for each flight."""
    return flights.top_creatives(read_table(spark, data_dir, REPORT))


def flight_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly media cost per flight."""
    return flights.compute_monthly_spend(*read_tables(spark, data_dir, FACTS, MAPS))


def split_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate impressions per creative on the days that only have a flight total."""
    return flights.allocate_flight_totals(
        read_inputs(spark, data_dir), ScratchDir(spark)
    )


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly raw delivery by advertiser, campaign and site, with subtotals."""
    return placements.build_monthly_rollup(read_table(spark, data_dir, FACTS))


def placement_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each placement's delivery with its booking."""
    return placements.compute_pacing(read_table(spark, data_dir, FACTS))


def delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placement days whose impressions spike or drop sharply."""
    return placements.detect_anomalies(read_table(spark, data_dir, FACTS))


def approx_active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct placements and ads per site, by month and overall."""
    return estimates.estimate_active_inventory(read_table(spark, data_dir, FACTS))


def approx_impression_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily impressions per ad for each site."""
    return estimates.estimate_impression_quantiles(read_table(spark, data_dir, FACTS))


def approx_trigger_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of consumer lag on the trigger stream."""
    return estimates.estimate_trigger_lag(read_table(spark, data_dir, TRIGGER_BATCHES))


def heavy_delivery_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placements, campaigns, imports and sites that account for 1% or more of all facts."""
    return estimates.find_hot_keys(read_table(spark, data_dir, FACTS))
