"""Joins that stay parallel when join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.session import fits_broadcast
from adtally.sources.scratch import ScratchDir

NUM_SALTS = 8

# Dates are bucketed into two-week stripes, which wrap around after a year.
STRIPE_DAYS = 14
NUM_STRIPES = 26

# Column holding a daily row's date-derived salt, one of ``NUM_SALTS`` values per key.
DATE_SALT_COLUMN = "_lane"

# Many-to-many join targets: rows per bucket on each side of a key, and output pairs per task.
TILE_ROWS = 256
PAIRS_PER_TASK = 1_000_000

# A Bloom filter has at most this many 64-bit words, which bounds its broadcast size.
FILTER_WORDS = 1 << 21
BITS_PER_KEY = 4


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    A lookup within the session's broadcast threshold is broadcast, avoiding a shuffle. A larger one
    is joined on the key plus a routing column derived from it. That gives each side its own shuffle,
    not shared with an adjacent aggregation, which is the only plan shape in which adaptive query
    execution splits a skewed partition across as many tasks as it needs.

    With ``salt_by``, those columns of ``df`` also salt every key into ``NUM_SALTS`` buckets up front.
    The lookup is replicated once per salt, so use this only when it is much smaller than ``df``.
    """
    if missing := set(salt_by) - set(df.columns):
        raise ValueError(f"cannot salt by {sorted(missing)}")
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    row_route = lookup_routes = key_hash = F.hash(*on).cast("bigint")
    if salt_by:
        # A row with a null join key never matches, so it can go to any partition.
        has_key = reduce(and_, map(F.isnotnull, on))
        row_route = key_hash + F.when(
            has_key, F.pmod(F.hash(*salt_by), F.lit(NUM_SALTS))
        ).otherwise(F.hash(*salt_by))
        lookup_routes = F.explode(F.sequence(key_hash, key_hash + (NUM_SALTS - 1)))
    joined = df.withColumn("_route", row_route).join(
        lookup.withColumn("_route", lookup_routes), [*on, "_route"], how
    )
    return joined.drop("_route")


def _period(day: Column) -> Column:
    return F.floor(F.unix_date(day) / STRIPE_DAYS)


def repartition_by_date_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition daily rows by ``key`` and ``DATE_SALT_COLUMN``, splitting hot keys by two-week period.

    ``join_date_salted_lookup``, and any grouping or window on both columns, then reuse this partitioning.
    """
    salt = F.pmod(F.coalesce(_period(F.col("date")), F.lit(0)), F.lit(NUM_SALTS)).cast(
        "int"
    )
    return df.withColumn(DATE_SALT_COLUMN, salt).repartition(key, DATE_SALT_COLUMN)


def join_date_salted_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table to the output of ``repartition_by_date_salt``."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, "left")
    return df.join(
        lookup.withColumn(
            DATE_SALT_COLUMN, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        ),
        [key, DATE_SALT_COLUMN],
        "left",
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Run a many-to-many inner join with the output balanced across tasks.

    Adaptive query execution sizes tasks by input, so it misses a key whose few rows produce most of
    the output. Here each side of a key is split into buckets, and each pair of buckets (a tile) gets
    its own partition key. Both sides are read twice, so they should be cheap to read.
    """
    counts = [
        df.groupBy(*on).agg(F.count("*").alias(name))
        for df, name in ((left, "_left"), (right, "_right"))
    ]
    key_counts = scratch.save(counts[0].join(counts[1], list(on)))
    (num_pairs,) = key_counts.agg(F.sum(F.col("_left") * F.col("_right"))).first()
    hot_keys = scratch.sized(
        key_counts.filter(F.greatest("_left", "_right") > TILE_ROWS)
    )
    tile_key = ["_left_share", "_right_share"]

    def repartition_by_tile(
        df: DataFrame, this_side: str, other_side: str
    ) -> DataFrame:
        num_buckets = {
            side: F.coalesce(F.ceil(F.col(side) / TILE_ROWS), F.lit(1))
            for side in (this_side, other_side)
        }
        return (
            join_lookup(df, hot_keys, on, "left")
            .withColumn(
                f"{this_side}_share",
                F.pmod(F.xxhash64(*df.columns), num_buckets[this_side]),
            )
            .withColumn(
                f"{other_side}_share",
                F.explode(F.sequence(F.lit(0), num_buckets[other_side] - 1)),
            )
            .drop(this_side, other_side)
            .repartition(ceil((num_pairs or 1) / PAIRS_PER_TASK), *on, *tile_key)
        )

    return (
        repartition_by_tile(left, "_left", "_right")
        .join(
            repartition_by_tile(right, "_right", "_left").hint("merge"),
            [*on, *tile_key],
        )
        .drop(*tile_key)
    )


def join_date_ranges(
    df: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    day: str = "date",
    span: tuple[str, str] = ("date_start", "date_end"),
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the ranges with the same key whose ``span`` contains its ``day``.

    The date stripe is part of the join key. It salts hot keys by date, and a row is compared only
    with ranges near its own date. A range is replicated to each stripe it overlaps, so at most
    ``NUM_STRIPES`` times even if it is open-ended. Null and reversed ranges never match. For rows
    that are not pre-aggregated, ``salt_by`` splits each stripe further, as in ``join_lookup``.
    """
    start, end = map(F.col, span)
    first_period = _period(start)
    last_period = _period(end)
    key_aliases = {name: f"_range_{name}" for name in on}
    striped = (
        ranges.filter(start <= end)
        .withColumn(
            "_period",
            F.explode(
                F.sequence(
                    first_period, F.least(last_period, first_period + (NUM_STRIPES - 1))
                )
            ),
        )
        .withColumnsRenamed(key_aliases)
    )
    condition = [
        *(F.col(name) == F.col(alias) for name, alias in key_aliases.items()),
        F.pmod(_period(F.col(day)), F.lit(NUM_STRIPES))
        == F.pmod("_period", F.lit(NUM_STRIPES)),
        F.col(day).between(start, end),
    ]
    if salt_by:
        striped = striped.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        )
        condition.append(F.pmod(F.hash(*salt_by), F.lit(NUM_SALTS)) == F.col("_salt"))
    return df.join(striped, condition, how).drop(
        "_period", "_salt", *key_aliases.values()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    key_aliases = {name: f"_other_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _bloom_filter_probe(key: Sequence[Column]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = F.xxhash64(*key)
    bit_positions = (
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    return F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(FILTER_WORDS)), mask


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    ``keys`` has a subset of the columns of ``df``, with the same types, and nulls compare equal. A Bloom
    filter of bounded size lets most rows skip the shuffle of the exact join that must follow. The more
    keys there are, the more false positives reach that join.
    """
    word_index, mask = _bloom_filter_probe([F.col(name) for name in keys.columns])
    bloom = keys.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(mask).alias("_filter_bits")
    )
    may_match = (word_index == bloom["_filter_word"]) & (
        bloom["_filter_bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom), may_match, "left_semi"), df.join(
        F.broadcast(bloom), may_match, "left_anti"
    )
