"""Exact deduplication: group by a 128-bit content hash, then compare bytes to rule out collisions.

Only hashes are shuffled for the full corpus. Texts are shuffled only if their hash is not unique, and
each task deduplicates locally first, so even a very large group shuffles one text per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.spread import salted_join, keep_representatives
from adtally.llm.text import collapse_whitespace
from adtally.operators.joins import join_null_safe, join_lookup, split_by_bloom_filter
from adtally.sources.scratch import ScratchDir


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _find_hash_collisions(candidates: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the rows whose hash maps to more than one distinct ``content`` value."""
    content_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    colliding_hashes = scratch.save(
        content_counts.filter(F.col("count") > 1).select("hash")
    )
    if colliding_hashes.isEmpty():
        return candidates.limit(0)
    return scratch.save(
        join_lookup(candidates, colliding_hashes, ["hash"], "left_semi", salt_by=["id"])
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_bytes: int = 16,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are duplicates if they are identical after collapsing whitespace runs to one space. ``digest``
    is the SHA-256 of the normalized text, and its first ``hash_bytes`` bytes are the grouping hash; a
    shorter hash costs more comparisons but gives the same result. The smallest id in each group is kept.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids sort
    last. Duplicate rows each count toward ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    scratch = ScratchDir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    short_hash = F.substring("digest", 1, hash_bytes)
    group_stats = F.struct(F.min("id").alias("leader"), F.count("*").alias("members"))

    doc_hashes = scratch.save(
        texts.select("id", _digest(collapse_whitespace("text")).alias("digest"))
    )
    doc_hashes = doc_hashes.withColumn("hash", short_hash)
    hash_groups = scratch.save(
        doc_hashes.groupBy("hash")
        .agg(group_stats.alias("shared"))
        .filter(F.col("shared.members") > 1)
    )

    candidate_texts, _ = split_by_bloom_filter(
        texts, salted_join(doc_hashes, hash_groups, "hash", ["id"]).select("id")
    )
    candidates = (
        candidate_texts.select("id", collapse_whitespace("text").alias("content"))
        .withColumn("digest", _digest(F.col("content")))
        .withColumn("hash", short_hash)
    )
    collisions = _find_hash_collisions(candidates, scratch)

    # Resolve hash collisions by regrouping the affected rows on their full content.
    content_groups = collisions.groupBy("content").agg(group_stats.alias("own"))
    regrouped = (
        salted_join(collisions, content_groups, "content", ["id"])
        .select("id", "digest", "own")
        .distinct()
    )
    with_groups = join_null_safe(
        salted_join(doc_hashes, hash_groups, "hash", ["id"], "left"),
        regrouped,
        ["id", "digest"],
        "left",
    )
    group = F.coalesce(
        "own",
        "shared",
        F.struct(F.col("id").alias("leader"), F.expr("1L").alias("members")),
    )
    return with_groups.select(
        F.col("id").alias(id_col),
        group["leader"].alias("keep_id"),
        group["members"].alias("group_size"),
        F.col("id").eqNullSafe(group["leader"]).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, even for identical rows, with columns unchanged."""
    duplicates = find_exact_duplicates(docs, id_col, text_col).filter(
        F.col("group_size") > 1
    )
    keep_flags = ScratchDir(docs.sparkSession).save(
        duplicates.select(id_col, "digest", "kept")
    )
    return keep_representatives(
        docs, id_col, _digest(collapse_whitespace(text_col)), keep_flags
    )
