"""Tests that the skew-handling helpers return exact results and distribute hot keys across tasks."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from adtally.llm import spread
from tests.llm.corpora import to_sorted_tuples


@pytest.fixture(scope="module")
def wide(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.enabled": False,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def max_partition_fraction(df, column):
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(sizes) / sum(sizes)


def test_salted_join_and_prefix_sum_distribute_hot_key_across_partitions(wide):
    df = wide.range(30_000).withColumn("key", F.expr("IF(id % 3 = 0, 0, id % 1000)"))
    joined = spread.salted_join(
        df,
        wide.range(1000).selectExpr("id AS key", "id + 1 AS n"),
        "key",
        ["id"],
        "left",
    )
    assert max_partition_fraction(joined, "n") < 0.06
    prefix_sums = spread.with_exclusive_prefix_sum(
        df, "before", F.lit(1), ["key"], F.expr("id DIV 100"), ["id"]
    )
    assert max_partition_fraction(prefix_sums, "before") < 0.06


def test_prefix_sum_carries_over_across_buckets(spark):
    df = spark.range(50).withColumn("key", F.col("id") % 2)
    prefix_sums = spread.with_exclusive_prefix_sum(
        df, "before", F.col("id"), ["key"], F.expr("id DIV 7"), ["id"]
    )
    expected = [
        pair
        for key in (0, 1)
        for pair in zip(range(key, 50, 2), accumulate(range(key, 50, 2), initial=0))
    ]
    assert to_sorted_tuples(prefix_sums.select("id", "before")) == sorted(expected)
