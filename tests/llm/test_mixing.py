from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adtally.llm import queries
from adtally.llm.mixing import (
    compute_document_sizes,
    mix,
    select_mixed_documents,
    compute_source_targets,
    count_sampled_tokens,
)
from adtally.llm.text import word_count
from tests.llm.corpora import (
    to_sorted_tuples,
    sample_rows,
    table,
    with_clashing_columns,
    split_words,
)

SIZES_SCHEMA = "doc bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(totals, weights, budget, max_epochs):
    targets, limits = {}, {source: max_epochs * size for source, size in totals.items()}
    while True:
        uncapped = [source for source in totals if source not in targets]
        scale = (budget * sum(totals.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: limits[source]
            for source in uncapped
            if scale * weights[source] > limits[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = table(
        spark,
        [(1, "a", 10), (2, "b", 200), (3, None, 790), (4, "unweighted", 0)],
        SIZES_SCHEMA,
    )
    weights = table(spark, [("a", 5), ("b", 2), (None, 1)], WEIGHTS_SCHEMA)
    assert to_sorted_tuples(
        compute_source_targets(sizes, weights, budget=1.5, max_epochs=2)
    ) == [
        (None, 790, 1080),
        ("a", 10, 20),
        ("b", 200, 400),
        ("unweighted", 0, 0),
    ]
    assert [
        row[2]
        for row in to_sorted_tuples(
            compute_source_targets(sizes, weights, budget=9, max_epochs=1)
        )
    ] == [790, 10, 200, 0]


def test_blocks_have_equal_size_and_every_prefix_follows_source_weights(unbroadcast):
    sizes = table(
        unbroadcast,
        [(doc, "abc"[doc % 3], 1 + doc * 7 % 90) for doc in range(600)],
        SIZES_SCHEMA,
    )
    targets = compute_source_targets(
        sizes,
        table(unbroadcast, [("a", 5), ("b", 2), ("c", 1)], WEIGHTS_SCHEMA),
        max_epochs=3,
    )
    spans = sorted(mix(sizes, targets, block_tokens=32).collect())

    tokens_by_slot = Counter()
    source_by_slot = {}
    epochs_by_source = defaultdict(list)
    for span in spans:
        assert span.offset == tokens_by_slot[span.slot]
        assert source_by_slot.setdefault(span.slot, span.source) == span.source
        assert 0 <= span.start < span.start + span.length <= span.size
        tokens_by_slot[span.slot] += span.length
        epochs_by_source[span.source].append(span.epoch)
    assert sum(tokens != 32 for tokens in tokens_by_slot.values()) <= 3
    assert all(epochs == sorted(epochs) for epochs in epochs_by_source.values())
    assert set(epochs_by_source["a"]) == {0, 1}

    block_counts = Counter()
    for prefix_length, source in enumerate(source_by_slot.values(), 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - prefix_length * weight / 8) < 4
            for name, weight in zip("abc", (5, 2, 1))
        )

    assert (
        sorted(mix(sizes.repartition(5), targets, block_tokens=32).collect()) == spans
    )
    assert sorted(mix(sizes, targets, block_tokens=32, seed=1).collect()) != spans


def test_sampling_handles_edge_case_rows(spark):
    rows = [
        (1, None, 5),
        (1, None, 5),
        (None, None, 5),
        (2, "a", None),
        (3, "a", 0),
        (4, "a", 3_000_000),
        (5, "b", 7),
    ]
    sizes = with_clashing_columns(
        table(spark, rows, SIZES_SCHEMA), "stream", "epoch", "quota"
    )
    targets = compute_source_targets(
        sizes,
        table(spark, [(None, 1), ("a", 1), ("b", None)], WEIGHTS_SCHEMA),
        budget=5,
        max_epochs=2,
    )
    sampled_tokens = count_sampled_tokens(sizes, targets, mix(sizes, targets)).select(
        "doc", "taken"
    )
    assert to_sorted_tuples(sampled_tokens) == [
        (None, 10),
        (1, 10),
        (2, 0),
        (3, 0),
        (4, 6_000_000),
        (5, 0),
    ]


def test_partitions_contain_whole_documents_in_mix_order(spark, scratch):
    rows = [
        (doc_id, "word " * (1 + doc_id % 9), "ab"[doc_id % 2]) for doc_id in range(200)
    ]
    edge_cases = [
        *[rows[0]] * 50,
        (None, "no id", None),
        (None, "none either", None),
        (200, None, "a"),
    ]
    docs = with_clashing_columns(
        table(spark, rows + edge_cases, "doc_id bigint, text string, source string"),
        "place",
    )
    sizes = compute_document_sizes(docs, word_count("text"))
    targets = compute_source_targets(
        sizes,
        table(spark, [("a", 3), ("b", 1), (None, 1)], WEIGHTS_SCHEMA),
        max_epochs=2,
    )
    spans = scratch.save(mix(sizes, targets, block_tokens=16))

    sampled_tokens = Counter()
    for span in spans.orderBy("slot", "offset").collect():
        sampled_tokens[span.doc, span.epoch, span.size] += span.length
    expected = [
        doc.id
        for (doc, _, size), tokens in sampled_tokens.items()
        if 2 * tokens >= size
    ]

    mixed = select_mixed_documents(docs, sizes, spans)
    assert mixed.columns == docs.columns
    partitions = defaultdict(list)
    for partition_id, doc_id in mixed.select(
        F.spark_partition_id(), "doc_id"
    ).collect():
        partitions[partition_id].append(doc_id)
    assert sum(map(len, partitions.values())) == len(expected)
    assert all(
        doc_ids == [doc_id for doc_id in expected if doc_id in doc_ids]
        for doc_ids in partitions.values()
    )
    assert expected.count(None) == 4


def test_empty_input_returns_no_rows(spark):
    sizes = table(spark, [], SIZES_SCHEMA)
    assert (
        mix(
            sizes, compute_source_targets(sizes, table(spark, [], WEIGHTS_SCHEMA))
        ).collect()
        == []
    )


def test_source_mix_meets_targets_within_rounding(spark, samples):
    docs = sample_rows(samples / "sf0.01", "documents")
    totals, sampled_tokens = Counter(), Counter()
    for doc in docs:
        totals[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(
        totals,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(totals))},
        1.5,
        2,
    )

    rows = queries.source_mix(spark, str(samples / "sf0.01")).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            totals[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.5)
