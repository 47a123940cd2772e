"""Near-duplicate clustering using SimHash fingerprints.

Texts are scanned once. Fingerprints are deduplicated first, so exact duplicates add no search cost.
Clusters are the connected components of the edges found by the pigeonring filter.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.pigeonring import find_similarity_edges
from adtally.llm.spread import salted_join, keep_representatives
from adtally.llm.text import null_to_empty
from adtally.operators.graphs import connected_components
from adtally.sources.scratch import ScratchDir

HASH_SEED = 42

# Number of shingle hashes to unpack into bits per batch.
SHINGLES_PER_BATCH = 50_000


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text, setting each bit by strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A to Z are lowercased. Every occurrence of a shingle counts.
    Text shorter than ``shingle_words`` words forms a single shingle, and null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_bucket: int = 8192
) -> DataFrame:
    """Cluster rows of ``id`` and ``fingerprint``, adding ``component_id``, ``component_size`` and ``kept``."""
    scratch = ScratchDir(fingerprints.sparkSession)
    fingerprints = scratch.save(fingerprints.select("id", "fingerprint"))
    member_key = F.struct(F.isnull("id").alias("unnamed"), "id", "fingerprint")
    with ScratchDir(fingerprints.sparkSession) as temp_scratch:
        grouped = fingerprints.groupBy("fingerprint").agg(
            F.min(member_key).alias("first"), F.count("*").alias("n")
        )
        distinct = temp_scratch.save(grouped)
        components = connected_components(
            find_similarity_edges(distinct, max_distance, temp_scratch, max_bucket),
            temp_scratch,
        )
        with_components = distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        duplicates = temp_scratch.save(
            with_components.filter(
                F.isnotnull("component") | (F.col("n") > 1)
            ).withColumn("component", F.coalesce("component", "fingerprint"))
        )
        representatives = duplicates.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("n").alias("members")
        )
        clusters = scratch.save(
            salted_join(
                duplicates, representatives, "component", ["fingerprint"]
            ).select("fingerprint", "leader", "members")
        )
    representative_key = F.coalesce("leader", member_key)
    return salted_join(fingerprints, clusters, "fingerprint", ["id"], "left").select(
        "id",
        "fingerprint",
        representative_key["id"].alias("component_id"),
        F.coalesce("members", F.lit(1)).alias("component_size"),
        (representative_key == member_key).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id``, ``component_size`` and ``kept`` flag for each input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Each cluster is a connected
    component of those matches, identified by its smallest id. The row with that id is kept.

    Null and blank texts have fingerprint zero and are matched normally; long texts are not truncated.
    Null ids sort last. Duplicate rows each count toward the cluster size and get the same ``kept`` flag.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("id"),
        fingerprint(text_col, shingle_words).alias("fingerprint"),
    )
    return cluster_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "id", id_col
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, even among identical rows, preserving all columns."""
    duplicates = find_near_duplicates(
        docs, id_col, text_col, shingle_words, max_distance
    ).filter(F.col("component_size") > 1)
    keep_flags = ScratchDir(docs.sparkSession).save(
        duplicates.select(id_col, "fingerprint", "kept")
    )
    return keep_representatives(
        docs, id_col, fingerprint(text_col, shingle_words), keep_flags
    )
