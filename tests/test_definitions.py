"""Tests that each named query with a SQL definition returns the same results as that SQL."""

import shutil

import pytest

from adtally.catalog import named_queries
from adtally.definitions import get_query_sql
from tests.builders import write_tables
from tests.compare import assert_matches_sql

QUERIES = named_queries()

# Approximations and models have no exact expected result; other tests check their error bounds.
APPROXIMATE_QUERIES = {
    "approx_active_inventory",
    "approx_impression_quantiles",
    "approx_trigger_lag",
    "click_rate_model",
    "placement_forecast",
    "suggest_line_items",
    "weekday_profile_clusters",
}
EXACT_QUERIES = [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
MAIN_JOBS = [
    "expected_delivery",
    "reconcile",
    "apply_trigger_batch",
    "refresh_read_set",
    "retract_failed_imports",
    "stream_refresh",
    "stream_change_feed",
    "ingest_trigger_events",
]


def check(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_query_sql(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        *MAIN_JOBS,
        "attribution_funnel",
        "request_impact",
        "stream_late_corrections",
        "conflict_register_audit",
    ],
)
def test_matches_sql_on_sample_tables_without_broadcast_joins(
    unbroadcast, samples, ahead, name
):
    assert ahead(check(unbroadcast, str(samples / "sf0.001"))) > 0


@pytest.mark.parametrize(
    "name",
    [
        *MAIN_JOBS,
        "date_spine",
        "export_newest_first",
        "load_source_tables",
        "map_edit_reach",
        "validate_inputs",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, ahead, name):
    ahead(check(spark, write_tables(tmp_path)))


@pytest.mark.parametrize("name", ["creative_delivery", "export_newest_first"])
def test_creative_queries_do_not_require_calendar_table(
    spark, messy_dir, tmp_path, name
):
    for table in ("raw_delivery", "import_metadata", "maps", "alignment_conflicts"):
        shutil.copy(f"{messy_dir}/{table}.parquet", tmp_path)
    assert (
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)), messy_dir, get_query_sql(name)
        )
        > 0
    )
