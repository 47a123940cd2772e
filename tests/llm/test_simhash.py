import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from adtally.llm import queries
from adtally.llm.pigeonring import Ring, find_similarity_edges
from adtally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    sample_rows,
    table,
    with_clashing_columns,
    split_words,
)

BASE_TEXT = " ".join(f"w{i}" for i in range(3000))
EDGE_CASE_DOCS = [
    (1, BASE_TEXT),
    (2, BASE_TEXT.upper() + " and more"),
    (2, BASE_TEXT.upper() + " and more"),
    (None, BASE_TEXT),
    (4, None),
    (3, " \n"),
    (5, "two words"),
    (6, "Two\tWords"),
    (7, "ÄB c d e f"),
    (8, "äB c d e f"),
    (9, "a b c d e f g " * 20_000),
]


def reference_fingerprint(text):
    tokens = [word.encode().lower() for word in split_words(text)]
    shingles = [
        tokens[i : i + 4] for i in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance=4):
    """Label each fingerprint with the smallest index in its connected component, comparing all pairs."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def flip_random_bits(rng, value, n_bits, among=63):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), n_bits))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_key_and_chain_filters_have_no_false_negatives(distance):
    ring = Ring(distance)
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, distance)), np.uint64)
    matched = np.zeros(len(differences), bool)
    for start, mask in ring.key_masks():
        passes = differences & np.uint64(mask % 2**64) == 0
        for length, chain in enumerate(ring.chain_masks()[:, start], 1):
            passes &= np.bitwise_count(differences & chain) <= ring.budget(length)
        matched |= passes
    assert matched.all()


@pytest.mark.parametrize(("distance", "max_bucket"), [(4, 8192), (2, 64), (6, 8192)])
def test_clustering_matches_brute_force_on_chains_and_dense_clusters(
    unbroadcast, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(
                rng, fingerprints[-1], rng.choice([distance] * 5 + [distance + 1])
            )
        )
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(0, 7), among=20)
        for _ in range(700)
    ]
    df = table(
        unbroadcast, list(enumerate(fingerprints)), "id bigint, fingerprint bigint"
    )
    clusters = cluster_fingerprints(df, distance, max_bucket).select(
        "id", "component_id"
    )
    assert to_sorted_tuples(clusters) == list(
        enumerate(reference_clusters(fingerprints, distance))
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark, scratch):
    dense_cluster = [
        (sum(pair),) for pair in combinations([1 << bit for bit in range(63)], 2)
    ]
    edges = find_similarity_edges(
        table(spark, dense_cluster, "fingerprint bigint"), 4, scratch
    )
    assert len(dense_cluster) - 1 <= edges.count() < 35 * len(dense_cluster)


def test_assigns_fingerprints_and_clusters_to_edge_case_rows(spark):
    rows = to_sorted_tuples(
        find_near_duplicates(
            with_clashing_columns(table(spark, EDGE_CASE_DOCS), "fingerprint")
        )
    )
    assert [(row[0], row[1] % 2**64) for row in rows] == [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in to_sorted_tuples(EDGE_CASE_DOCS)
    ]
    assert [(row[0], *row[2:]) for row in rows] == [
        (None, 1, 4, False),
        (1, 1, 4, True),
        (2, 1, 4, False),
        (2, 1, 4, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
    ]


def test_keeps_one_row_per_cluster(spark):
    docs = with_clashing_columns(
        table(spark, [*EDGE_CASE_DOCS, EDGE_CASE_DOCS[0]]), "fingerprint"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in to_sorted_tuples(deduplicated)] == [1, 3, 5, 7, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_near_copies_query_matches_brute_force(spark, samples):
    docs = sorted(
        sample_rows(samples / "sf0.001", "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    component_ids = [docs[i]["doc_id"] for i in reference_clusters(fingerprints)]
    actual = queries.near_copies(spark, str(samples / "sf0.001")).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_sorted_tuples(actual) == [
        (doc["doc_id"], f"{bits:016x}", component_id)
        for doc, bits, component_id in zip(docs, fingerprints, component_ids)
    ]
