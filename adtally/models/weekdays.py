"""Cluster placements by their day-of-week delivery distribution."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.models.features import get_delivery_days
from adtally.session import run_concurrently
from adtally.sources.scratch import ScratchDir

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def build_weekday_profiles(facts: DataFrame) -> DataFrame:
    """Compute each weekday's share of an average week, Monday first, for placements that delivered on all seven."""
    means = [
        F.avg(F.when(F.col("weekday") == weekday, F.col("impressions")))
        for weekday in range(7)
    ]
    weekly_total = F.col("week")
    return (
        get_delivery_days(facts)
        .groupBy("placement_id")
        .agg(F.array(*means).alias("means"), sum(means).alias("week"))
        .filter(weekly_total.isNotNull())
        .select(
            "placement_id",
            F.transform("means", lambda mean: mean / weekly_total).alias("profile"),
        )
    )


def cluster_placements(
    facts: DataFrame, scratch: ScratchDir, n_clusters: int = 4
) -> DataFrame:
    """Cluster weekday profiles with k-means and return each placement's ``weekend_share`` and ``cluster_id``."""
    features = scratch.save(build_weekday_profiles(facts)).select(
        "placement_id",
        (F.col("profile")[5] + F.col("profile")[6]).alias("weekend_share"),
        array_to_vector("profile").alias("features"),
    )
    if features.isEmpty():
        return features.drop("features").withColumn("cluster_id", F.lit(0))
    # The block solver fails if there are fewer distinct profiles than clusters.
    kmeans = partial(KMeans, k=n_clusters, predictionCol="cluster_id", solver="row")
    fit_tasks = [partial(kmeans(seed=seed).fit, features) for seed in SEEDS]
    best_model = min(
        run_concurrently(scratch.spark, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).drop("features")
