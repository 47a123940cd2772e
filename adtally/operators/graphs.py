"""Connected components and shortest paths that scale to long chains and high-degree nodes.

Both use the same approach at any graph size: each task processes a bounded subset of the edges with
numpy, and only results for the nodes shared between subsets are exchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, count
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import join_lookup
from adtally.sources.scratch import ScratchDir

# A task contracts this many Arrow batches at a time: a million edges by default.
BATCHES_PER_CONTRACTION = 100

# Target number of edges per graph partition in the shortest-path search.
PIECE_EDGES = 1_000_000

UNREACHED = np.iinfo(np.int64).max


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find over the pairs in ``a`` and ``b``. ``roots`` maps each index to its set's smallest member."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _relax(
    labels: np.ndarray, a: np.ndarray, b: np.ndarray, edge_weight: int = 1
) -> np.ndarray:
    """Relax edges until no label exceeds a neighbour's by more than ``edge_weight``."""
    tails = np.concatenate([a, b])
    heads = np.concatenate([b, a])[np.argsort(tails)]
    degrees = np.bincount(tails, minlength=len(labels))
    end_offsets = degrees.cumsum()
    frontier = np.flatnonzero(labels < UNREACHED)
    while len(frontier):
        counts = degrees[frontier]
        cumulative_counts = counts.cumsum()
        neighbours = heads[
            np.arange(cumulative_counts[-1])
            + (end_offsets[frontier] - cumulative_counts).repeat(counts)
        ]
        candidates = labels[frontier].repeat(counts) + edge_weight
        improved = candidates < labels[neighbours]
        np.minimum.at(labels, neighbours[improved], candidates[improved])
        frontier = np.unique(neighbours[improved])
    return labels


def _find_local_roots(edges: DataFrame, seed: int, with_depth: bool) -> DataFrame:
    """Find the ``root`` of every ``node`` within each chunk of edges, using only that chunk.

    The root is the node with the lowest ``rank``, a hash that varies with ``seed`` so that no ordering
    of node ids slows convergence. With ``with_depth``, ``depth`` is the distance from the root.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CONTRACTION):
            edge_batch = pa.concat_batches(chunk)
            encoded = pa.concat_arrays(
                [edge_batch["a"], edge_batch["b"]]
            ).dictionary_encode()
            endpoints = encoded.indices.to_numpy()
            ranks = np.empty(len(encoded.dictionary), np.int64)
            ranks[endpoints] = np.concatenate(
                [edge_batch["rank_a"], edge_batch["rank_b"]]
            )
            order = np.argsort(ranks)
            nodes = encoded.dictionary.take(order)
            ranks = ranks[order]
            indices = np.arange(len(order))
            a, b = np.split(np.argsort(order)[endpoints], 2)
            root = merge_roots(indices.copy(), a, b)
            depth = (
                _relax(np.where(root == indices, 0, UNREACHED), a, b)
                if with_depth
                else np.zeros_like(root)
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(root),
                    "rank": ranks[root],
                    "depth": depth,
                }
            )

    rebalanced = edges.toDF("a", "b").distinct().hint("rebalance", "a")
    ranked = rebalanced.withColumns(
        {f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    node_type = edges.dtypes[0][1]
    return ranked.mapInArrow(
        contract_partition,
        f"node {node_type}, root {node_type}, rank bigint, depth bigint",
    )


def _contract_graph(
    edges: DataFrame, scratch: ScratchDir, with_place: bool
) -> DataFrame:
    """Label each ``node`` with its ``component`` and, optionally, a locality-preserving sort key ``place``.

    In each iteration every task contracts its local edges, and only conflicting root assignments form
    the next, much smaller graph. ``place`` lists a node's depth in each iteration, last iteration first.
    """
    levels = []
    for seed in count():
        roots = scratch.save(_find_local_roots(edges, seed, with_place))
        min_roots = roots.groupBy("node").agg(
            F.min(F.struct("rank", "root", "depth")).alias("best")
        )
        sort_key = (
            F.array("best.rank", "best.depth")
            if with_place
            else F.array().cast("array<bigint>")
        )
        parents = min_roots.select(
            "node", F.col("best.root").alias("component"), sort_key.alias("place")
        )
        levels.append(parents)
        edges = (
            roots.join(parents, "node")
            .filter(F.col("root") != F.col("component"))
            .select("root", "component")
        )
        if edges.isEmpty():
            break
    labels = levels.pop()
    for parents in reversed(levels):
        merged = join_lookup(
            parents,
            labels.toDF("component", "merged_into", "outer_place"),
            ["component"],
            "left",
        )
        sort_key = F.coalesce(F.concat("outer_place", "place"), "place")
        resolved = merged.withColumns(
            {"component": F.coalesce("merged_into", "component"), "place": sort_key}
        )
        labels = scratch.save(resolved.select(labels.columns))
    return labels


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a member node.

    ``edges`` must have two columns of the same type.
    """
    return _contract_graph(edges, scratch, with_place=False).drop("place")


def _search_partition(links: pa.Table, offers: pa.Table) -> pa.Table:
    """Propagate the candidate distances in ``offers`` through one partition; ties go to the smallest source."""
    encoded = (
        pa.chunked_array([*links["a"].chunks, *links["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    sources = offers["source"].unique().sort()
    initial_labels = (
        offers["distance"].to_numpy() * len(sources)
        + pc.index_in(offers["source"], sources).to_numpy()
    )
    labels = np.full(len(encoded.dictionary), UNREACHED)
    labels[pc.index_in(offers["vertex"], encoded.dictionary).to_numpy()] = (
        initial_labels
    )
    reached = np.flatnonzero(
        _relax(labels, *np.split(encoded.indices.to_numpy(), 2), len(sources))
        < UNREACHED
    )
    distance, source = np.divmod(labels[reached], len(sources))
    return pa.table(
        {
            "vertex": encoded.dictionary.take(reached),
            "distance": distance,
            "source": sources.take(source),
        }
    )


def _partition_graph(memberships: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Convert memberships to bipartite edges (``a``, ``b``), partitioned by locality with partition id ``piece``.

    A vertex id is a node name prefixed with ``n`` or a group name prefixed with ``g``, so a hop is two edges.
    """
    anchors = memberships.groupBy("group").agg(
        F.min("node").alias("anchor"), F.count("*").alias("members")
    )
    shared = scratch.save(
        join_lookup(memberships, anchors.filter(F.col("members") > 1), ["group"])
    )
    labelled = join_lookup(
        shared,
        _contract_graph(shared.select("anchor", "node"), scratch, with_place=True),
        ["node"],
    )
    partitioned = labelled.repartitionByRange(
        ceil(shared.count() / PIECE_EDGES) or 1, "place", "node", "group"
    )
    vertices = (
        F.concat(F.lit(kind[0]), kind).alias(endpoint)
        for kind, endpoint in (("node", "a"), ("group", "b"))
    )
    return scratch.save(
        partitioned.select(F.spark_partition_id().alias("piece"), *vertices)
    )


def _select_nearest_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("vertex")
        .agg(F.min(F.struct("distance", "source")).alias("best"))
        .select("vertex", "best.*")
    )


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the ``hops`` from each reachable ``node`` to its nearest ``source``; ties go to the smallest source.

    ``memberships`` holds distinct (``node``, ``group``) string pairs. Members of a group are one hop
    apart, but member pairs are never materialized. ``sources`` holds distinct nodes.

    Each partition is searched to convergence within a task, then sends its boundary vertex labels to
    the other partitions. A path therefore costs one iteration per partition crossed, not one per hop.
    """
    edges = _partition_graph(memberships, scratch)
    vertex_partitions = scratch.save(
        edges.select("piece", F.explode(F.array("a", "b")).alias("vertex")).distinct()
    )
    boundary = scratch.save(
        join_lookup(
            vertex_partitions,
            vertex_partitions.groupBy("vertex").count().filter("count > 1"),
            ["vertex"],
            "left_semi",
        )
    )
    seeds = sources.select(F.concat(F.lit("n"), "node"), F.expr("0L"), "node").toDF(
        "vertex", "distance", "source"
    )

    result_paths, best_labels, frontier = (
        [],
        seeds.limit(0),
        scratch.save(vertex_partitions.join(seeds, "vertex")),
    )
    while active_partitions := [
        row.piece for row in frontier.select("piece").distinct().collect()
    ]:
        cogrouped = (
            edges.filter(F.col("piece").isin(active_partitions))
            .groupBy("piece")
            .cogroup(frontier.groupBy("piece"))
        )
        result_paths.append(scratch.new_path())
        cogrouped.applyInArrow(
            _search_partition, "vertex string, distance bigint, source string"
        ).write.parquet(result_paths[-1])
        reached = (
            scratch.spark.read.schema(seeds.schema)
            .parquet(result_paths[-1])
            .join(boundary, "vertex", "left_semi")
        )
        previous_labels = best_labels
        best_labels = scratch.save(_select_nearest_labels(best_labels.union(reached)))
        frontier = scratch.save(
            boundary.join(best_labels.subtract(previous_labels), "vertex")
        )

    labels = scratch.spark.read.schema(seeds.schema).parquet(*result_paths).union(seeds)
    nodes = _select_nearest_labels(labels.filter(F.col("vertex").startswith("n")))
    return nodes.selectExpr(
        "substr(vertex, 2) AS node", "INT(distance / 2) AS hops", "source"
    )
