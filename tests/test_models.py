"""Tests that evaluate models on held-out dates and placements."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adtally.models import forecast, queries, suggestions
from adtally.schemas import FACTS, MAPS
from adtally.sources.folder import read_tables
from tests.builders import day, fact, make_df, mapping, write_tables
from tests.compare import collect_sorted_rows
from tests.messy import generate_messy_tables

MODELS = [
    "click_rate_model",
    "placement_forecast",
    "weekday_profile_clusters",
    "suggest_line_items",
]


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def facts(data_dir):
    return pd.read_parquet(f"{data_dir}/{FACTS.name}.parquet")


@pytest.fixture(scope="module")
def daily(facts):
    return (
        facts.groupby(["placement_id", "date"], as_index=False)
        .impressions.sum()
        .query("impressions > 0")
    )


def poisson_loss(clicks, expected):
    return (clicks * np.log(np.maximum(clicks, 1) / expected) - clicks + expected).sum()


def test_click_rate_model_beats_constant_baseline(spark, data_dir, facts):
    predictions = queries.click_rate_model(spark, data_dir).toPandas()
    with_impressions = facts[facts.impressions > 0]
    assert len(predictions) == (with_impressions.date >= date(2025, 6, 1)).sum()

    valid = with_impressions[
        with_impressions.clicks.between(0, with_impressions.impressions)
    ]
    train = valid[valid.date < date(2025, 6, 1)]
    holdout = valid.merge(predictions, on=list(FACTS.key))
    baseline_rate = train.clicks.sum() / train.impressions.sum()
    loss = poisson_loss(holdout.clicks, holdout.click_rate * holdout.impressions)
    assert loss < 0.3 * poisson_loss(
        holdout.clicks, baseline_rate * holdout.impressions
    )


def test_click_rates_are_valid_probabilities_without_label_leakage(
    spark, messy_dir, tmp_path
):
    rows = generate_messy_tables(seed=1)[FACTS.name]
    altered_rows = [
        row | {"clicks": 1} if row["date"] >= date(2025, 6, 1) else row for row in rows
    ]
    predictions = collect_sorted_rows(queries.click_rate_model(spark, messy_dir))
    altered_predictions = collect_sorted_rows(
        queries.click_rate_model(
            spark, write_tables(tmp_path, raw_delivery=altered_rows)
        )
    )
    assert predictions
    assert all(0 < row[-1] < 1 for row in predictions)
    assert [row[-1] for row in predictions] == pytest.approx(
        [row[-1] for row in altered_predictions]
    )


def test_forecast_beats_last_week_mean_baseline(spark, data_dir, daily):
    predictions = queries.placement_forecast(spark, data_dir).toPandas()
    last_week = daily[daily.date.between(date(2025, 6, 17), date(2025, 6, 23))]
    baseline = last_week.groupby("placement_id").impressions.mean()
    assert predictions.groupby(
        "placement_id"
    ).date.nunique().to_dict() == dict.fromkeys(baseline.index, 7)

    joined = daily.merge(
        predictions, on=["placement_id", "date"], suffixes=("", "_forecast")
    )
    log_mae = (
        (np.log1p(joined.impressions_forecast) - np.log1p(joined.impressions))
        .abs()
        .mean()
    )
    assert (
        log_mae
        < 0.7
        * (np.log1p(joined.placement_id.map(baseline)) - np.log1p(joined.impressions))
        .abs()
        .mean()
    )


def test_forecast_reproduces_weekly_seasonality_without_lookahead(spark):
    rows = [
        fact(1, day(n), 100 if day(n).weekday() >= 5 else 1000) for n in range(-40, 11)
    ]
    rows += [fact(1, day(11), 10**9), fact(2, day(10), 50)]
    rows += [fact(3, day(3), 50), fact(4, day(10), -5), fact(5, day(9), None)]
    predictions = forecast.forecast_next_week(
        make_df(spark, FACTS, rows), day(10)
    ).collect()
    assert sorted(row[:2] for row in predictions) == [
        (placement, day(n)) for placement in (1, 2) for n in range(11, 18)
    ]
    for placement, forecast_date, impressions in predictions:
        assert impressions == pytest.approx(
            50 if placement == 2 else 100 if forecast_date.weekday() >= 5 else 1000,
            rel=0.02,
        )


def test_weekday_clusters_explain_most_variance(spark, data_dir, daily):
    clusters = (
        queries.weekday_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("placement_id")
        .sort_index()
    )
    weekday_means = (
        daily.groupby(["placement_id", daily.date.map(date.weekday)])
        .impressions.mean()
        .unstack()
        .dropna()
    )
    profiles = weekday_means.div(weekday_means.sum(axis=1), axis=0)
    assert list(clusters.index) == list(profiles.index)
    assert list(clusters.weekend_share) == pytest.approx(
        list(profiles[5] + profiles[6])
    )
    assert set(clusters.cluster_id) == {0, 1, 2, 3}
    within_cluster_sse = (
        (profiles - profiles.groupby(clusters.cluster_id).transform("mean"))
        .pow(2)
        .sum()
        .sum()
    )
    assert within_cluster_sse < 0.3 * (profiles - profiles.mean()).pow(2).sum().sum()


def test_equal_profiles_share_a_cluster(spark, tmp_path):
    rows = [
        fact(placement, day(n), placement) for placement in (1, 2, 4) for n in range(7)
    ]
    clusters = queries.weekday_profile_clusters(
        spark, write_tables(tmp_path, raw_delivery=rows)
    ).collect()
    assert len(clusters) == 3
    assert len({row.cluster_id for row in clusters}) == 1


def test_suggestions_beat_campaign_mode_baseline_on_held_out_mappings(
    spark, data_dir, facts, scratch
):
    maps = pd.read_parquet(f"{data_dir}/{MAPS.name}.parquet").query(
        "is_deleted == False"
    )
    placements = facts[["placement_id", "campaign_id"]].drop_duplicates("placement_id")
    labels = placements.assign(vendor_id=placements.placement_id.astype(str)).merge(
        maps, on="vendor_id"
    )
    labels = labels.drop_duplicates(["placement_id", "li_code"])
    is_holdout = labels.placement_id.isin(
        labels.placement_id.drop_duplicates().sample(frac=0.2, random_state=1)
    )
    holdout = labels[is_holdout]
    train = labels[~is_holdout]

    facts_df, maps_df = read_tables(spark, data_dir, FACTS, MAPS)
    train_maps_df = maps_df.where(~F.col("vendor_id").isin(set(holdout.vendor_id)))
    predictions = suggestions.suggest_mappings(
        facts_df, train_maps_df, scratch
    ).toPandas()
    n_correct = len(holdout.merge(predictions, on=["placement_id", "li_code"]))
    campaign_modes = train.groupby("campaign_id").li_code.agg(
        lambda codes: codes.mode()[0]
    )
    assert n_correct > 0.6 * holdout.placement_id.nunique()
    assert (
        n_correct
        > 1.3 * (holdout.campaign_id.map(campaign_modes) == holdout.li_code).sum()
    )


def test_no_suggestion_without_a_related_mapped_placement(spark, scratch):
    rows = [
        fact(1, day(1), 1),
        fact(2, day(1), 1),
        fact(3, day(1), 1, campaign_id=9, advertiser_id=9),
    ]
    maps = [
        mapping("LI-1", 1, 1, day(1), day(2)),
        mapping("LI-2", 1, 2, day(1), day(2), is_deleted=True),
    ]
    result_df = suggestions.suggest_mappings(
        make_df(spark, FACTS, rows), make_df(spark, MAPS, maps), scratch
    )
    assert collect_sorted_rows(
        result_df.select("placement_id", "li_code", "confidence")
    ) == [(2, "LI-1", 1.0), (3, None, None)]


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_messy_and_empty_tables(spark, messy_dir, tmp_path, ahead, name):
    input_dirs = (messy_dir, write_tables(tmp_path))
    messy_result, empty_result = ahead(
        lambda name: [
            getattr(queries, name)(spark, path).collect() for path in input_dirs
        ]
    )
    assert messy_result
    assert all(
        math.isfinite(value) and value >= 0
        for row in messy_result
        for value in row
        if isinstance(value, float)
    )
    assert empty_result == []
