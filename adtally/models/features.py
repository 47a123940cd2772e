"""Model features extracted from facts. Missing values are empty strings, never null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.analytics.placements import aggregate_daily_impressions

_AD_SIZE_PATTERN = r"\b([0-9]+x[0-9]+|video[0-9]+s)\b"


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a label, replacing null with an empty string."""
    return F.coalesce(F.lower(F.trim(text)), F.lit(""))


def extract_ad_size() -> Column:
    """Extract a size such as ``300x250`` or ``video15s`` from the placement name, falling back to the ad name."""
    return F.regexp_extract(F.concat_ws(" ", "placement", "ad"), _AD_SIZE_PATTERN, 1)


def extract_audience() -> Column:
    """Extract the audience from a placement name of the form ``brand|site|audience|size``."""
    return normalize_label(F.split_part("placement", F.lit("|"), F.lit(3)))


def get_delivery_days(facts: DataFrame) -> DataFrame:
    """Return placement days with positive total impressions, adding ``weekday`` from 0 (Monday) to 6."""
    return (
        aggregate_daily_impressions(facts)
        .filter(F.col("impressions") > 0)
        .withColumn("weekday", F.weekday("date"))
    )
