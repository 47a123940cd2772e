"""Click-through rate model for benchmarking ads and placements.

The predicted rate is the overall rate times one factor each for format, site, advertiser, placement and ad.
Each factor is the ratio of observed clicks to those predicted by the coarser levels, shrunk towards 1 by a
gamma prior. Factors are stored as DataFrames to scale to any number of ads. Unseen values get a factor of 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_measures, sum_measures_or_zero
from adtally.models.features import extract_ad_size, normalize_label
from adtally.operators.joins import join_lookup
from adtally.sources.scratch import ScratchDir


class Level(NamedTuple):
    """A factor's grouping keys and its prior strength, as a pseudo-count of clicks."""

    keys: tuple[str, ...]
    prior_clicks: float


LEVELS = (
    Level(("size", "pricing"), 20),
    Level(("site",), 20),
    Level(("advertiser_id",), 50),
    Level(("placement_id",), 10),
    Level(("placement_id", "ad_id"), 20),
)

# Caps one placement's contribution, in expected clicks, to a factor shared across placements.
MAX_PLACEMENT_CLICKS = 20

# Predictions are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-9


def _with_features(facts: DataFrame) -> DataFrame:
    features = {
        "size": extract_ad_size(),
        "pricing": normalize_label("placement_cost_structure"),
        "site": normalize_label("site_keyname"),
    }
    return facts.withColumns(features)


def _apply_factor(
    df: DataFrame, level: Level, factors: DataFrame, salt_by: tuple[str, ...] = ()
) -> DataFrame:
    joined = join_lookup(df, factors, level.keys, "left", salt_by)
    return joined.withColumn(
        "click_rate", F.col("click_rate") * F.coalesce("factor", F.lit(1.0))
    ).drop("factor")


@dataclass(frozen=True)
class ClickRateModel:
    overall_rate: float
    factors: dict[Level, DataFrame]

    @classmethod
    def fit(cls, facts: DataFrame, scratch: ScratchDir) -> ClickRateModel:
        """Fit the model on facts with positive impressions and clicks between 0 and the impression count."""
        valid_facts = facts.filter(
            (F.col("impressions") > 0)
            & F.col("clicks").between(0, F.col("impressions"))
        )
        keys = sorted({key for level in LEVELS for key in level.keys})
        aggregated = scratch.save(
            _with_features(valid_facts).groupBy(keys).agg(*sum_measures())
        )
        totals = aggregated.agg(*sum_measures_or_zero()).first()
        overall_rate = (totals.clicks + 0.5) / (totals.impressions + 1)

        damping = 1 / (1 + F.sum("impressions") * overall_rate / MAX_PLACEMENT_CLICKS)
        aggregated = join_lookup(
            aggregated,
            aggregated.groupBy("placement_id").agg(damping.alias("damping")),
            ["placement_id"],
        )
        aggregated = aggregated.withColumn("click_rate", F.lit(overall_rate))
        factors = {}
        for level in LEVELS:
            weight = F.lit(1.0) if "placement_id" in level.keys else F.col("damping")
            observed = F.sum(weight * F.col("clicks")) + level.prior_clicks
            predicted = (
                F.sum(weight * F.col("click_rate") * F.col("impressions"))
                + level.prior_clicks
            )
            factors[level] = scratch.save(
                aggregated.groupBy(*level.keys).agg(
                    (observed / predicted).alias("factor")
                )
            )
            aggregated = _apply_factor(aggregated, level, factors[level])
        return cls(overall_rate, factors)

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add a predicted ``click_rate``, strictly between 0 and 1. The input's ``clicks`` column is not used."""
        predictions = _with_features(facts).withColumn(
            "click_rate", F.lit(self.overall_rate)
        )
        for level, factors in self.factors.items():
            predictions = _apply_factor(
                predictions, level, factors, salt_by=("ad_id", "date")
            )
        clipped_rate = F.least(
            F.greatest("click_rate", F.lit(PROBABILITY_EPSILON)),
            F.lit(1 - PROBABILITY_EPSILON),
        )
        return predictions.select(*facts.columns, clipped_rate.alias("click_rate"))
