"""Tests that physical plans scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from adtally.analytics import flights
from adtally.operators import attribution, joins, mappings, pruning
from adtally.operators.joins import NUM_STRIPES, join_date_ranges, join_lookup
from adtally.plans.inputs import read_inputs
from adtally.plans.refresh import build_requests
from adtally.schemas import ID, ID_TYPE, REPORT
from adtally.sources.folder import read_table
from tests.builders import NOW


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_fact_scans(df):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and "raw_delivery" in line
    ]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and using an 8 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def make_skewed_df(session):
    """Build 90,000 rows spanning six months, with a third of them on the hot key 0."""
    df = session.range(0, 90_000, numPartitions=16)
    return df.selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        "DATE '2025-01-01' + INT(id % 181) AS date",
    )


def max_partition_fraction(df):
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("id")).collect()
    )
    assert sum(row[1] for row in partition_stats) == 90_000
    return max(row[1] for row in partition_stats) / 90_000


@pytest.mark.parametrize("salt_by", [(), ("id",)])
def test_lookup_join_splits_hot_key(large, salt_by):
    skewed_df = make_skewed_df(large)
    lookup_df = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    assert (
        max_partition_fraction(
            join_lookup(skewed_df, lookup_df, ["key"], salt_by=salt_by).filter("n > 0")
        )
        < 0.1
    )


def test_salted_lookup_join_distributes_null_keys_without_aqe(large):
    no_aqe_session = large.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 64,
        "adaptive.enabled": False,
    }.items():
        no_aqe_session.conf.set(f"spark.sql.{name}", value)
    skewed_df = make_skewed_df(no_aqe_session).withColumn("key", F.nullifzero("key"))
    lookup_df = no_aqe_session.range(1000).selectExpr("id AS key", "id AS n")
    assert (
        max_partition_fraction(
            join_lookup(skewed_df, lookup_df, ["key"], "left", salt_by=["id"])
        )
        < 0.03
    )


def test_range_join_splits_hot_key_with_unbounded_ranges(large):
    date_bounds = ["DATE '0001-01-01' AS date_start", "DATE '9999-12-31' AS date_end"]
    ranges_df = large.range(1000).selectExpr("id AS key", *date_bounds)
    assert (
        max_partition_fraction(
            join_date_ranges(make_skewed_df(large), ranges_df, ["key"])
        )
        < 0.1
    )


def test_conflict_join_distributes_skewed_line_item_across_tasks(large):
    no_aqe_session = large.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 64,
        "adaptive.enabled": False,
    }.items():
        no_aqe_session.conf.set(f"spark.sql.{name}", value)
    skewed_df = make_skewed_df(no_aqe_session).selectExpr(
        "id", "'LI-' || key AS li_code", "date AS date_start", "date AS date_end"
    )
    maps_df = skewed_df.selectExpr(
        "*",
        "id creative_rtb_id",
        "'v' vendor",
        "STRING(id) vendor_id",
        "false is_deleted",
    )
    periods_df = mappings.build_mapping_periods(
        maps_df, skewed_df.filter("id < 100").withColumn("li_code_2", F.col("li_code"))
    )
    assert (
        max_partition_fraction(periods_df.withColumnRenamed("creative_rtb_id", "id"))
        < 0.15
    )


def test_range_join_distinguishes_dates_in_same_stripe(spark):
    dates_df = spark.range(20 * NUM_STRIPES * 3).selectExpr(
        "0 AS key", "DATE '1969-06-01' + INT(id) AS date"
    )
    ranges_df = spark.sql(
        "SELECT 0 AS key, DATE '1969-12-30' AS date_start, DATE '1970-01-02' AS date_end"
    )
    assert join_date_ranges(dates_df, ranges_df, ["key"]).count() == 4


@pytest.mark.parametrize(
    ("filter_words", "most"), [(joins.FILTER_WORDS, 202), (1, 2000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, filter_words, most
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    df = spark.range(2000).select(F.nullifzero("id").alias("id"))
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        df, df.filter("id IS NULL OR id % 10 = 0")
    )
    candidate_ids = [row.id for row in candidates_df.collect()]
    assert {None, *range(10, 2000, 10)} <= set(candidate_ids)
    assert len(candidate_ids) <= most
    assert len(candidate_ids) + unmatched_df.count() == 2000


def test_report_uses_single_column_pruned_fact_scan_and_equi_joins(large, messy_dir):
    report_df = attribution.build_expected_report(read_inputs(large, messy_dir), NOW)
    (scan,) = find_fact_scans(report_df)
    assert re.findall(r"(\w+):", scan.split("ReadSchema: struct")[1]) == list(
        attribution.FACT_COLUMNS
    )
    assert not re.search(
        "NestedLoop|Cartesian|Python|BroadcastExchange|SinglePartition",
        get_physical_plan(report_df),
    )


@pytest.mark.parametrize(
    ("id_type", "column"),
    [("flight_id", "placement_id"), ("import_id", "import_record_id")],
)
def test_small_scope_pushes_predicates_down_to_fact_scan(
    large, messy_dir, scratch, id_type, column
):
    inputs = read_inputs(large, messy_dir)
    ids_df = build_requests(large, id_type, ["5", "6"]).select(ID_TYPE, ID)
    (scan,) = find_fact_scans(
        pruning.build_fact_selection(inputs.maps, ids_df, scratch).facts(inputs.facts)
    )
    pushed_filters = scan.split("PushedFilters")[1]
    assert f"In({column}, [" in pushed_filters
    assert (
        "LessThanOrEqual(date" in pushed_filters
        and "GreaterThanOrEqual(date" in pushed_filters
    ) == (id_type == "flight_id")


def test_small_scope_prunes_most_rows_from_each_input(spark, samples, scratch):
    inputs = read_inputs(spark, str(samples / "sf0.01"))
    ids_df = build_requests(
        spark, "import_id", inputs.facts.agg(F.max("import_record_id")).first()[0]
    ).select(ID_TYPE, ID)
    pruned = pruning.prune_for_ids(inputs, ids_df, scratch)
    for name in ("facts", "metadata", "maps", "conflicts"):
        assert getattr(pruned, name).count() < getattr(inputs, name).count() / 10


def test_top_creatives_applies_window_group_limit_before_shuffle(large, messy_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(flights.top_creatives(read_table(large, messy_dir, REPORT))),
    )
