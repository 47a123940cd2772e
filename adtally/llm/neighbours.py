"""Approximate nearest neighbour search by cosine similarity, using low-dimensional stable projections in a kd-tree.

A Gaussian projection to m dimensions multiplies a squared distance by a chi-square variable with m
degrees of freedom. Candidates are therefore verified in order of projected distance, and the search
terminates early once any point closer than the current k-th neighbour would already have been seen
with the requested confidence (Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in
High Dimensional Euclidean Space with a Tiny Index", 2014).

A top-level tree partitions the rows into shards of bounded size, and each task builds a subtree for its
shard. A query searches its own shard first, then only the shards that the termination test cannot prune.
Query vectors are deduplicated before the search to avoid pairwise comparisons among duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.kdtree import KdTree, nearest_first
from adtally.llm.spread import salted_join
from adtally.sources.scratch import ScratchDir

LEAF_ROWS = 1024
VERIFIED_AT_ONCE = 512
QUERIES_PER_TASK = 4096

# Squared distances within this tolerance are ties, so rounding error never excludes an equidistant neighbour.
TOLERANCE = 1e-9

NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the chi-square quantile (inverse CDF) for an even number of degrees of freedom."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail = sum(
            math.exp(n * math.log(half_mid) - half_mid - math.lgamma(n + 1))
            for n in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class _ProjectionSpace:
    """A random projection matrix and the chi-square quantile used for early termination."""

    projection: np.ndarray
    quantile: float

    def embed(
        self, batch: pa.RecordBatch | pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the scaled vectors, their norms and the projections of their unit vectors."""
        vectors = _to_scaled_matrix(batch["vector"], len(self.projection))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        # Round so that duplicate vectors get identical projections regardless of their batch.
        return vectors, norms, (vectors @ self.projection / norms[:, None]).round(7)

    def reach(self, score: float) -> float:
        """Return the squared projected search radius, beyond which a cosine similarity above ``score`` is unlikely."""
        return self.quantile * (2 - 2 * score + TOLERANCE)


def _assign_shards(
    space: _ProjectionSpace, top: KdTree, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``shard`` column from each row's top-level leaf and one of that leaf's ``parts`` hash partitions."""
    for batch in batches:
        tiebreakers = batch["tie"].to_numpy()
        yield batch.append_column(
            "shard",
            pa.array(
                top.leaf_of(space.embed(batch)[2], tiebreakers) * parts
                + tiebreakers % parts
            ),
        )


def _route(
    space: _ProjectionSpace, top: KdTree, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each query to the other shards that may contain a score above its ``floor``."""
    for batch in batches:
        min_scores = batch["floor"].to_numpy()
        primary_shards = batch["shard"].to_numpy()
        for row_idx, point in enumerate(space.embed(batch)[2]):
            leaves = top.leaves_within(point, space.reach(min_scores[row_idx]))
            shards = np.setdiff1d(
                leaves[:, None] * parts + np.arange(parts), primary_shards[row_idx]
            )
            probes = batch.take(np.full(len(shards), row_idx))
            yield probes.set_column(
                batch.schema.get_field_index("shard"), "shard", pa.array(shards)
            )


def _search_shard(
    space: _ProjectionSpace, k: int, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` in a shard, verifying candidates in projected distance order until early termination."""
    ids = shard["id"].to_numpy()
    vectors, norms, points = space.embed(shard)
    tree = KdTree(points, ids, (len(ids) // (2 * LEAF_ROWS)).bit_length())
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, min_score, vector, norm, point in zip(
        queries["id"].to_numpy(), queries["floor"].to_numpy(), *space.embed(queries)
    ):
        best_ids = np.empty(0, np.int64)
        best_scores = np.empty(0)
        for candidates, distance_bound in nearest_first(
            tree, points, point, VERIFIED_AT_ONCE
        ):
            scores = np.einsum("ij,j->i", vectors[candidates], vector) / (
                norms[candidates] * norm
            )
            if (eligible := scores >= min_score).any():
                best_ids = np.append(best_ids, ids[candidates[eligible]])
                best_scores = np.append(best_scores, scores[eligible])
                order = np.lexsort((best_ids, -best_scores))[:k]
                best_ids = best_ids[order]
                best_scores = best_scores[order]
                min_score = best_scores[-1] if len(best_scores) == k else min_score
            if distance_bound > space.reach(min_score):
                break
        for name, values in zip(
            results, (np.full(len(best_scores), query_id), best_ids, best_scores)
        ):
            results[name].append(values)
    return pa.table({name: np.concatenate(values) for name, values in results.items()})


def _search(
    space: _ProjectionSpace,
    k: int,
    index: DataFrame,
    visits: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Search each query-shard pair in ``visits``, splitting a hot shard's queries across multiple tasks."""
    task_counts = scratch.save(
        visits.groupBy("shard").agg(
            F.ceil(F.count("*") / QUERIES_PER_TASK).alias("tasks")
        )
    )
    queries = salted_join(visits, task_counts, "shard", ["id"]).select(
        "shard",
        F.pmod(F.xxhash64("tie"), "tasks").alias("task"),
        "id",
        "vector",
        "floor",
    )
    replicated_index = index.join(task_counts, "shard").select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"),
        "id",
        "vector",
    )
    cogrouped = replicated_index.groupBy("shard", "task").cogroup(
        queries.groupBy("shard", "task")
    )
    return cogrouped.applyInArrow(
        lambda shard, asked: _search_shard(space, k, shard, asked), NEIGHBOURS_SCHEMA
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return (
        df.select(
            F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(
            F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("tie", F.xxhash64("id"))
    )


def _select_top_k(
    queries: DataFrame,
    asked: DataFrame,
    candidates: DataFrame,
    k: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each query's top ``k`` from the candidates for its deduplicated vector in ``asked``, excluding self-matches."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    neighbour_lists = scratch.save(
        candidates.withColumn("place", rank)
        .filter(F.col("place") <= k + 1)
        .groupBy(F.col("query_id").alias("search"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias(
                "nearest"
            )
        )
    )
    searches = asked.select("vector", F.col("id").alias("search"))
    query_to_search = scratch.save(
        salted_join(queries, searches, "vector", ["id"]).select("id", "search")
    )
    top_k = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["vec_id"] != F.col("id")), 1, k
    )
    return (
        salted_join(query_to_search, neighbour_lists, "search", ["id"])
        .select(F.col("id").alias("query_id"), F.posexplode(top_k).alias("at", "near"))
        .select(
            "query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score"
        )
    )


def _sample(df: DataFrame, num_rows: int, size: int) -> pa.Table:
    """Return a deterministic sample, drawn independently of ``tie`` order so that ``tie`` splits duplicates evenly."""
    sample_hash = F.xxhash64("tie", F.lit("sample"))
    stride = max(1, num_rows // (2 * size + 64))
    return (
        df.filter(F.pmod(sample_hash, F.lit(stride)) == 0)
        .orderBy(sample_hash)
        .limit(size)
        .toArrow()
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 0.97,
    projections: int = 12,
    shard_rows: int = 8192,
    sample_rows: int = 16_384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    A true neighbour is found with probability at least ``confidence``. The top-level tree is fitted on at
    most ``sample_rows`` rows; all rows are indexed, in shards of up to roughly ``shard_rows``. The better
    the neighbours are separated from the other vectors, the fewer candidates are verified.

    Self-matches are excluded, and ties are broken by ascending id. Rows are dropped if their id is null
    or their vector is null, empty, all zeros, or contains a null or non-finite value. Shorter vectors are
    zero-padded. For duplicate ids, the lexicographically smallest vector is used. Other columns are
    ignored, and empty input returns no rows.
    """
    if (
        min(k, shard_rows, sample_rows, projections) < 1
        or projections % 2
        or not 0 < confidence < 1
    ):
        raise ValueError(
            "sizes must be positive, projections even, and confidence between 0 and 1"
        )
    spark = vectors.sparkSession
    vector_df = _filter_valid_vectors(vectors, id_col, vector_col)
    query_df = _filter_valid_vectors(queries, id_col, vector_col)
    with ScratchDir(spark) as scratch:
        vector_df, query_df = scratch.save(vector_df), scratch.save(query_df)
        if not (num_rows := vector_df.count()):
            return spark.createDataFrame(
                [], "query_id bigint, rank int, vec_id bigint, score double"
            )
        unique_queries = scratch.save(
            query_df.groupBy("vector")
            .agg(F.min("id").alias("id"))
            .withColumn("tie", F.xxhash64("id"))
        )
        dimensions = (
            vector_df.unionByName(unique_queries)
            .agg(F.max(F.size("vector")))
            .first()[0]
        )
        projection = np.random.default_rng(seed).standard_normal(
            (dimensions, projections)
        )
        space = _ProjectionSpace(
            projection, chi_square_quantile(confidence, projections)
        )

        sample = _sample(vector_df, num_rows, sample_rows)
        num_shards = math.ceil(num_rows / shard_rows)
        # Cap the depth so each leaf has enough samples to be sized reliably; hash-partition the leaves beyond that.
        depth = min((num_shards - 1).bit_length(), (len(sample) // 32).bit_length())
        layout = (
            space,
            KdTree(space.embed(sample)[2], sample["tie"].to_numpy(), depth),
            math.ceil(num_shards / 2**depth),
        )

        def with_shard(df: DataFrame) -> DataFrame:
            return df.mapInArrow(
                partial(_assign_shards, *layout),
                df.withColumn("shard", F.col("tie")).schema,
            )

        index = scratch.save(with_shard(vector_df))
        sharded_queries = scratch.save(with_shard(unique_queries))
        # Fetch k + 1 neighbours because the results may include a self-match.
        primary_hits = scratch.save(
            _search(
                space,
                k + 1,
                index,
                sharded_queries.withColumn("floor", F.lit(-math.inf)),
                scratch,
            )
        )
        min_score = F.when(F.count("*") == k + 1, F.min("score"))
        thresholds = primary_hits.groupBy(F.col("query_id").alias("id")).agg(
            min_score.alias("floor")
        )
        bounded = sharded_queries.join(thresholds, "id", "left").fillna(
            {"floor": -math.inf}
        )
        secondary_hits = _search(
            space,
            k + 1,
            index,
            bounded.mapInArrow(partial(_route, *layout), bounded.schema),
            scratch,
        )
        return ScratchDir(spark).save(
            _select_top_k(
                query_df, unique_queries, primary_hits.union(secondary_hits), k, scratch
            )
        )
