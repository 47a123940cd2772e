"""Line deduplication by per-host document frequency, using only built-in Spark expressions.

A line is boilerplate on a host if the fraction of that host's pages containing it exceeds a threshold. The
same line is kept on hosts where it is rare, which preserves quotations while removing menus and footers.

Lines are counted by 64-bit hash, with partial aggregation before the shuffle. Regardless of page count, a
host has fewer boilerplate lines than its average lines per page divided by the ratio. The hashes therefore
fit in one row that is joined to the host's pages, so page text is never exploded and shuffled line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.spread import salted_join
from adtally.llm.text import null_to_empty
from adtally.sources.scratch import ScratchDir

# Each host's boilerplate hashes are split into this many buckets, so that a lookup scans only a few hashes.
NUM_HASH_BUCKETS = 128


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v")))


def _hash_bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(NUM_HASH_BUCKETS))


def _find_boilerplate_by_host(
    pages: DataFrame, max_ratio: float, min_pages: int, scratch: ScratchDir
) -> DataFrame:
    """Return a ``boilerplate`` map of hash bucket to line hashes for each ``host`` that has boilerplate."""
    line_hashes = F.array_remove(
        F.array_distinct(F.transform("lines", _line_hash)), _line_hash(F.lit(""))
    )
    pages_with_host = pages.filter(F.isnotnull("host"))
    frequent_lines = scratch.save(
        pages_with_host.select("host", F.explode_outer(line_hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("line").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    host_page_counts = scratch.save(
        pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    return (
        salted_join(frequent_lines, host_page_counts, "host", ["line"])
        .filter(F.col("pages") / F.col("host_pages") > max_ratio)
        .groupBy("host", _hash_bucket(F.col("line")).alias("slot"))
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "lines"))).alias(
                "boilerplate"
            )
        )
    )


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.2,
    min_pages: int = 2,
    id_col: str = "page_id",
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Remove boilerplate lines and return each page's id, host, cleaned text, ``n_lines`` and ``n_dropped``.

    A line is dropped, regardless of position, if it appears in more than ``max_ratio`` of the host's pages and
    in at least ``min_pages`` of them. Matching ignores surrounding whitespace, and blank lines are always kept.

    Null text is treated as empty (zero lines) but still counts as a page; long texts are not truncated. Pages
    with a null host keep all their lines. Every row counts as a page, even with a null or duplicate id.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_ratio <= 1 or min_pages < 1:
        raise ValueError(
            "max_ratio must be above 0 and at most 1, and min_pages positive"
        )
    scratch = ScratchDir(pages.sparkSession)
    split_pages = pages.select(
        F.col(id_col).alias("id"),
        F.col(host_col).alias("host"),
        F.split(null_to_empty(text_col), "\n").alias("lines"),
    )
    boilerplate_by_host = scratch.save(
        _find_boilerplate_by_host(split_pages, max_ratio, min_pages, scratch)
    )

    def should_keep(line: Column) -> Column:
        is_boilerplate = F.array_contains(
            F.try_element_at("boilerplate", _hash_bucket(_line_hash(line))),
            _line_hash(line),
        )
        return ~F.coalesce(is_boilerplate, F.lit(False))

    return (
        salted_join(split_pages, boilerplate_by_host, "host", ["id"], "left")
        .withColumn("kept", F.filter("lines", should_keep))
        .select(
            F.col("id").alias(id_col),
            F.col("host").alias(host_col),
            F.array_join("kept", "\n").alias(text_col),
            F.when(F.col("lines") == F.array(F.lit("")), 0)
            .otherwise(F.size("lines"))
            .cast("bigint")
            .alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        )
    )
