import math

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm import neighbours, queries
from adtally.llm.kdtree import KdTree, nearest_first
from adtally.llm.neighbours import chi_square_quantile, nearest_neighbours
from tests.llm.corpora import (
    to_sorted_tuples,
    sample_rows,
    table,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, ids, matrix):
    """Return mean recall@5 against exact cosine search, asserting that scores and ranks are correct."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    recalls = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = dict(zip(ids.tolist(), unit_vectors @ unit_vectors[query_idx]))
        del scores[ids[query_idx]]
        query_results = [row for row in results if row[0] == ids[query_idx]]
        assert [row[1] for row in query_results] == [1, 2, 3, 4, 5]
        exact_scores = sorted((scores[row[2]] for row in query_results), reverse=True)
        assert [row[3] for row in query_results] == pytest.approx(
            exact_scores, abs=1e-12
        )
        recalls.append(
            len(
                {row[2] for row in query_results}
                & set(sorted(scores, key=scores.get)[-5:])
            )
            / 5
        )
    return np.mean(recalls)


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 2, 5.991), (0.95, 12, 21.026), (0.5, 6, 5.348)],
)
def test_chi_square_quantile_matches_reference_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kdtree_stays_balanced_with_duplicates_and_yields_points_by_distance():
    points = np.random.default_rng(0).standard_normal((960, 4))
    points[::3] = points[0]
    tiebreakers = np.arange(len(points))
    tree = KdTree(points, tiebreakers, depth=5)
    assert set(np.unique(tree.leaf_of(points, tiebreakers), return_counts=True)[1]) == {
        30
    }

    distances = np.square(points - points[1]).sum(axis=1)
    indices = np.concatenate(
        [batch for batch, _ in nearest_first(tree, points, points[1], run=7)]
    )
    assert sorted(indices) == list(tiebreakers)
    assert distances[indices] == pytest.approx(np.sort(distances))
    required_leaves = set(tree.leaf_of(points, tiebreakers)[distances <= 0.5])
    assert (
        required_leaves <= set(tree.leaves_within(points[1], 0.5)) < set(tree.members)
    )


def test_early_termination_skips_most_rows_for_well_separated_clusters(monkeypatch):
    rng, verified = np.random.default_rng(0), []
    matrix = np.repeat(
        rng.standard_normal((800, 32)), 10, axis=0
    ) + 0.1 * rng.standard_normal((8000, 32))
    rows = pa.table(
        {
            "id": np.arange(8000),
            "vector": list(matrix),
            "floor": np.full(8000, -math.inf),
        }
    )

    def nearest_first_spy(*args):
        for batch, distance_bound in nearest_first(*args):
            verified.extend(batch)
            yield batch, distance_bound

    monkeypatch.setattr(neighbours, "nearest_first", nearest_first_spy)
    space = neighbours._ProjectionSpace(
        rng.standard_normal((32, 12)), chi_square_quantile(0.97, 12)
    )
    self_id, *neighbour_ids = neighbours._search_shard(space, 6, rows, rows[:1])[
        "vec_id"
    ].to_pylist()
    assert (self_id, len(neighbour_ids)) == (0, 5)
    assert set(neighbour_ids) < set(range(1, 10))
    assert len(verified) < 800


@pytest.mark.parametrize(("dimensions", "sample_rows"), [(48, 16_384), (3, 64)])
def test_maintains_recall_across_many_shards(
    unbroadcast, monkeypatch, dimensions, sample_rows
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 50)
    monkeypatch.setattr(neighbours, "VERIFIED_AT_ONCE", 8)
    matrix = np.random.default_rng(1).standard_normal((4000, dimensions))
    vectors = table(unbroadcast, list(enumerate(matrix)), VECTORS_SCHEMA)
    results = nearest_neighbours(
        vectors,
        vectors.filter("vec_id % 50 = 0"),
        shard_rows=300,
        sample_rows=sample_rows,
    )
    assert compute_recall(to_sorted_tuples(results), np.arange(4000), matrix) >= 0.95


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1e300, 0]),
        (2, [1e-300]),
        (4, [0, 1]),
        (5, [-1, 0]),
    ]
    invalid_rows = [(None, [1, 0]), (6, None), (7, []), (8, [0, 0])]
    invalid_rows += [(9, [1, None]), (10, [1, math.nan]), (11, [math.inf, 1])]
    vectors = with_clashing_columns(
        table(spark, valid_rows + invalid_rows, VECTORS_SCHEMA),
        "vector",
        "shard",
        "tie",
    )
    results = nearest_neighbours(vectors, vectors.filter("vec_id = 1 OR vec_id > 5"))
    assert to_sorted_tuples(results) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 0.0),
        (1, 4, 5, -1.0),
    ]


def test_distributes_duplicates_across_shards_and_breaks_ties_by_smallest_id(
    spark, monkeypatch
):
    original_search = neighbours._search
    shard_sizes = []

    def search_spy(space, k, index, *args):
        shard_sizes.extend(size for _, size in index.groupBy("shard").count().collect())
        return original_search(space, k, index, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    vectors = table(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(4000)], VECTORS_SCHEMA
    )
    results = nearest_neighbours(
        vectors,
        vectors.filter("vec_id IN (1, 599)"),
        k=3,
        shard_rows=250,
        sample_rows=256,
    )
    assert [row[2] for row in to_sorted_tuples(results)] == [0, 2, 3, 0, 1, 2]
    assert max(shard_sizes) < 500


def test_deduplicates_query_vectors_and_excludes_self_matches(unbroadcast, monkeypatch):
    original_search = neighbours._search
    searched_ids = set()

    def search_spy(space, k, index, probes, scratch):
        searched_ids.update(row.id for row in probes.select("id").collect())
        return original_search(space, k, index, probes, scratch)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    vectors = table(
        unbroadcast,
        [(vec_id, [1.0, vec_id % 2]) for vec_id in range(600)],
        VECTORS_SCHEMA,
    )
    results = nearest_neighbours(
        vectors.filter("vec_id > 0"), vectors, k=2, shard_rows=100
    )
    assert to_sorted_tuples(results.drop("score")) == [
        (query_id, rank, neighbour_id)
        for query_id in range(600)
        for rank, neighbour_id in enumerate(
            [i for i in range(1, 8) if i % 2 == query_id % 2 and i != query_id][:2], 1
        )
    ]
    assert searched_ids == {0, 1}


def test_empty_inputs_return_no_rows(spark):
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    for vectors, query_vectors in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_neighbours(vectors, query_vectors).collect() == []


def test_similar_vectors_reaches_90_percent_recall(spark, samples):
    rows = sample_rows(samples / "sf0.1", "embeddings")
    ids, matrix = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    assert (
        compute_recall(
            to_sorted_tuples(queries.similar_vectors(spark, str(samples / "sf0.1"))),
            ids,
            matrix,
        )
        >= 0.9
    )
