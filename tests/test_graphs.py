"""Tests for connected components and shortest paths on chains, hubs and random graphs, using BFS as a reference."""

from collections import defaultdict
from random import Random

import pytest

from adtally.operators import graphs
from adtally.schemas import TableSpec
from adtally.sources.scratch import ScratchDir
from tests.builders import make_df


def make_pairs_df(spark, pairs):
    spec = TableSpec("pairs", {"node": "string", "group": "string"})
    return make_df(
        spark, spec, [{"node": node, "group": group} for node, group in pairs]
    )


def compute_distances(neighbours, source):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def scattered(spark):
    """Return a session that splits even small graphs across multiple tasks and Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


def test_connected_components_on_chain_hub_and_random_graph(scattered):
    rng = Random(1)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1000)]
    edges += [("hub", f"spoke{n}") for n in range(600)] * 2 + [
        ("alone", "alone"),
        ("", "é"),
        ("a\0b", "a\0c"),
    ]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(200)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)

    with ScratchDir(scattered) as scratch:
        labels = graphs.connected_components(
            make_pairs_df(scattered, edges), scratch
        ).collect()
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert sorted(node for node, _ in labels) == sorted(neighbours)
    assert all(
        nodes == compute_distances(neighbours, component).keys()
        for component, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize(
    ("piece_edges", "chain_length"), [(graphs.PIECE_EDGES, 500), (300, 500), (30, 8)]
)
def test_nearest_sources_match_bfs_for_any_subgraph_size(
    spark, monkeypatch, piece_edges, chain_length
):
    monkeypatch.setattr(graphs, "PIECE_EDGES", piece_edges)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    rng = Random(2)
    memberships = {
        (f"chain{n + offset}", f"link{n}")
        for n in range(chain_length)
        for offset in (0, 1)
    }
    memberships |= {
        (f"n{rng.randrange(60)}", f"g{rng.randrange(40)}") for _ in range(110)
    }
    memberships |= {("far", "island"), ("away", "island")}
    sources = ["chain0", "n1", "n2", "n3", "absent"]
    neighbours = defaultdict(set)
    for node, group in memberships:
        neighbours[node] |= {
            other_node
            for other_node, other_group in memberships
            if other_group == group
        }
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in compute_distances(neighbours, source).items():
            candidates_by_node[node].append((hops, source))

    with ScratchDir(session) as scratch:
        sources_df = make_pairs_df(
            session, [(source, "") for source in sources]
        ).select("node")
        actual = graphs.find_nearest_sources(
            make_pairs_df(session, memberships), sources_df, scratch
        ).collect()
    assert sorted(actual) == sorted(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_nearest_sources_scale_to_long_chain_with_large_hub(
    spark, scratch, monkeypatch
):
    monkeypatch.setattr(graphs, "PIECE_EDGES", 200_000)
    chain_df = spark.range(2 * 200_000).selectExpr(
        "id DIV 2 + id % 2 AS n", "md5(STRING(id DIV 2)) AS group"
    )
    hub_df = spark.range(200_000, 300_000).selectExpr("id AS n", "'hub' AS group")
    # Hash the node IDs so that their sort order is unrelated to adjacency.
    graph_df = chain_df.union(hub_df).selectExpr(
        "md5(STRING(n)) AS node", "group", "INT(least(n, 200001)) AS hops"
    )
    result_df = graphs.find_nearest_sources(
        graph_df.drop("hops"), graph_df.filter("hops = 0").select("node"), scratch
    )
    assert result_df.join(graph_df, ["node", "hops"], "left_semi").count() == 300_000
