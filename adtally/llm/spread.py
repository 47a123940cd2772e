"""Joins, prefix sums and deduplication that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.joins import join_null_safe, split_by_bloom_filter
from adtally.session import fits_broadcast

NUM_SALTS = 256


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with unique keys, salting each key's rows across up to ``NUM_SALTS`` tasks.

    Each lookup row is replicated only for the salts its key uses, so rare keys add no overhead. A
    lookup table within the session's broadcast threshold is broadcast instead.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALTS)))
    replicated_lookup = salted.select(on, "_salt").distinct().join(lookup, on)
    return salted.join(replicated_lookup, [on, "_salt"], how).drop("_salt")


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    stripe: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value`` over the preceding rows that share the same non-null ``keys``.

    Rows are ordered by ``stripe``, then ``order_by``. Each stripe is summed independently and only the
    stripe totals are combined in a single task, so ``stripe`` should have a few thousand distinct values.
    """
    striped = df.withColumns({"_stripe": stripe, "_value": value})
    frame = (Window.unboundedPreceding, Window.currentRow)
    across_stripes = Window.partitionBy(*keys).orderBy("_stripe").rowsBetween(*frame)
    within_stripe = (
        Window.partitionBy(*keys, "_stripe").orderBy(*order_by).rowsBetween(*frame)
    )
    stripe_offsets = (
        striped.groupBy(*keys, "_stripe")
        .agg(F.sum("_value").alias("_total"))
        .select(
            *keys,
            "_stripe",
            (F.sum("_total").over(across_stripes) - F.col("_total")).alias("_base"),
        )
    )
    prefix_sum = F.col("_base") + F.sum("_value").over(within_stripe) - F.col("_value")
    return (
        striped.join(stripe_offsets, [*keys, "_stripe"])
        .withColumn(output_col, prefix_sum)
        .drop("_stripe", "_value", "_base")
    )


def keep_representatives(
    df: DataFrame, id_col: str, content: Column, keep_flags: DataFrame
) -> DataFrame:
    """Deduplicate ``df`` to one row per duplicate group, preserving all columns.

    ``keep_flags`` lists the members of those groups in three columns: the id, the value of ``content``
    and whether to keep the member. Among rows with the same id and content, the one whose JSON sorts first is kept.
    """
    keep_flags = keep_flags.toDF("id", "content", "kept")
    duplicate_ids = (
        keep_flags.groupBy("id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    candidates, unique = split_by_bloom_filter(
        df, duplicate_ids.select(F.col("id").alias(id_col))
    )
    keyed = candidates.select(
        F.col(id_col).alias("id"), content.alias("content"), F.struct("*").alias("row")
    )
    representatives = (
        join_null_safe(
            keyed, keep_flags.filter(~F.col("kept")), ["id", "content"], "left_anti"
        )
        .groupBy("id", "content")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique.union(representatives.select("row.*"))
