"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from adtally.analytics import estimates, queries
from adtally.definitions import expand_sql_references
from tests.compare import fetch


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, samples):
    return messy_dir if request.param == "messy" else str(samples / "sf0.1")


def assert_quantiles(approx_quantiles, sorted_values):
    for quantile, estimate in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
        assert estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (quantile + 0.005) * len(
            sorted_values
        )
        assert bisect_right(sorted_values, estimate) >= (quantile - 0.005) * len(
            sorted_values
        )


def test_distinct_counts(spark, data_dir):
    sql = """SELECT site_keyname, date_trunc('month', date)::DATE AS month_start,
                    count(*), count(DISTINCT placement_id), count(DISTINCT ad_id)
             FROM raw_delivery WHERE impressions > 0 GROUP BY site_keyname, ROLLUP (month_start)"""
    exact_counts = {row[:2]: row[2:] for row in fetch(data_dir, sql)}
    rows = queries.approx_active_inventory(spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        n_facts, n_placements, n_ads = exact_counts[row.site_keyname, row.month_start]
        assert row.n_facts == n_facts
        assert (row.n_placements, row.n_ads) == pytest.approx(
            (n_placements, n_ads), rel=0.05, abs=2
        )


def test_distinct_counts_for_high_cardinality_site(spark):
    columns = [
        "'site' AS site_keyname",
        "DATE '2025-05-01' AS date",
        "1 AS impressions",
    ]
    facts_df = spark.range(500_000).selectExpr(
        *columns, "id DIV 10 AS placement_id", "id AS ad_id"
    )
    for row in estimates.estimate_active_inventory(facts_df).collect():
        assert (row.n_placements, row.n_ads) == pytest.approx(
            (50_000, 500_000), rel=0.05
        )


def test_impression_quantiles(spark, data_dir):
    sql = "SELECT site_keyname, list(impressions) FROM raw_delivery WHERE impressions IS NOT NULL GROUP BY ALL"
    impressions_by_site = dict(fetch(data_dir, sql))
    rows = queries.approx_impression_quantiles(spark, data_dir).collect()
    assert {row.site_keyname: row.n_facts for row in rows} == {
        site: len(values) for site, values in impressions_by_site.items()
    }
    for row in rows:
        assert_quantiles(
            (row.p50, row.p90, row.p99), sorted(impressions_by_site[row.site_keyname])
        )


def test_trigger_lag_quantiles(spark, data_dir):
    sql = """SELECT received_at::DATE, list(floor((epoch_us(received_at) - epoch_us(arrived_at)) / 1000)::BIGINT)
             FROM ${trigger_stream} WHERE arrived_at IS NOT NULL GROUP BY ALL"""
    lags_by_day = dict(fetch(data_dir, expand_sql_references(sql)))
    rows = queries.approx_trigger_lag(spark, data_dir).collect()
    assert {row[0]: row[1:3] for row in rows} == {
        day: (len(lags), max(lags)) for day, lags in lags_by_day.items()
    }
    for row in rows:
        assert_quantiles(
            (row.p50_ms, row.p90_ms, row.p99_ms), sorted(lags_by_day[row.received_date])
        )
