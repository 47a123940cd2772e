"""Suggest line items for unmapped placements by weighted voting.

Placements of one line item tend to share a campaign, run on about the same dates and have similar
names. Each placement is therefore described by categorical features, such as (campaign, start date bucket).
Training on mapped placements finds the most common line item per feature value and, per feature type, how
often placements with the same value share a line item. An unmapped placement's features then cast weighted
votes. There are no pairwise comparisons, so the cost is linear in campaign size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.models.features import extract_ad_size, extract_audience, normalize_label
from adtally.operators import mappings
from adtally.operators.joins import join_lookup
from adtally.sources.scratch import ScratchDir

# Date bucket widths in days. Each width is also used with a half-bucket offset.
DATE_STEPS = (4, 10, 30)


def describe_placements(facts: DataFrame) -> DataFrame:
    """Return one row per placement with its latest attributes and booked dates, falling back to delivery dates."""
    attributes = F.struct(
        "date", "advertiser_id", "campaign_id", "placement", "ad", "site_keyname"
    )
    return (
        facts.groupBy("placement_id")
        .agg(
            F.max(attributes).alias("latest"),
            F.min(F.coalesce("placement_start_date", "date")).alias("date_start"),
            F.max(F.coalesce("placement_end_date", "date")).alias("date_end"),
        )
        .select("placement_id", "latest.*", "date_start", "date_end")
    )


def _feature_columns() -> dict[str, list[Column]]:
    advertiser = F.col("advertiser_id")
    campaign = F.col("campaign_id")
    features = {
        "advertiser": [advertiser],
        "campaign": [campaign],
        "campaign, site": [campaign, normalize_label("site_keyname")],
        "campaign, audience and size": [
            campaign,
            extract_audience(),
            extract_ad_size(),
        ],
    }
    for step in DATE_STEPS:
        for offset in (0, step // 2):
            start, end = (
                F.floor((F.unix_date(date_col) + offset) / step)
                for date_col in ("date_start", "date_end")
            )
            features[f"campaign, start by {step}+{offset}"] = [campaign, start]
            features[f"campaign, end by {step}+{offset}"] = [campaign, end]
            features[f"campaign, start and end by {step}+{offset}"] = [
                campaign,
                start,
                end,
            ]
    return features


def _extract_features(placements: DataFrame) -> DataFrame:
    """Return one row per placement and feature type (``kind``), with the hashed feature value in ``clue``."""
    feature_hashes = [F.xxhash64(*columns) for columns in _feature_columns().values()]
    return placements.select(
        "*", F.posexplode(F.array(*feature_hashes)).alias("kind", "clue")
    )


def _learn_votes(examples: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the most common line item for each feature value, with the ``weight`` of its vote."""
    n = F.col("count")
    feature_stats = scratch.save(
        _extract_features(examples)
        .groupBy("kind", "clue", "li_code")
        .count()
        .groupBy("kind", "clue")
        .agg(
            F.max(F.struct(n, "li_code")).alias("top"),
            F.sum(n).alias("size"),
            F.sum(n * (n - 1)).alias("agreeing"),
        )
    )
    # Count each placement once per feature type, so one very common value does not dominate the agreement rate.
    size = F.col("size")
    agreement = (F.sum(F.try_divide("agreeing", size - 1)) + 1) / (
        F.sum(F.when(size > 1, size)) + 2
    )
    agreement_rates = feature_stats.groupBy("kind").agg(
        F.coalesce(agreement, F.lit(0.5)).alias("trust")
    )
    odds = F.col("trust") / (1 - F.col("trust"))
    return join_lookup(feature_stats, agreement_rates, ["kind"]).select(
        "kind",
        "clue",
        "top.li_code",
        (odds * F.col("top.count") / size).alias("weight"),
    )


def suggest_mappings(
    facts: DataFrame, maps: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Suggest a mapping for each placement without an active one.

    ``confidence`` is the top line item's share of the weighted votes. It and ``li_code`` are null
    when neither the placement's advertiser nor its campaign has a mapped placement to train on.
    """
    placements = scratch.save(describe_placements(facts))
    mapped = (
        mappings.with_placement_id(mappings.filter_active(maps))
        .select("placement_id", "li_code")
        .distinct()
    )
    votes = _learn_votes(join_lookup(mapped, placements, ["placement_id"]), scratch)
    unmapped = placements.join(
        mapped.select("placement_id").distinct(), "placement_id", "left_anti"
    )
    group_cols = ["placement_id", "campaign_id", "date_start", "date_end"]
    return (
        join_lookup(_extract_features(unmapped), votes, ["kind", "clue"], "left")
        .groupBy(*group_cols, "li_code")
        .agg(F.sum(F.col("weight").cast("decimal(28,9)")).alias("weight"))
        .groupBy(group_cols)
        .agg(
            F.max(F.struct("weight", "li_code"))["li_code"].alias("li_code"),
            F.try_divide(
                F.max("weight").cast("double"), F.sum("weight").cast("double")
            ).alias("confidence"),
        )
    )
