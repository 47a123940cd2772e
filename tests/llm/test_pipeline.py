"""Tests for the corpus pipeline. All documents, including the toxic one, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import table, with_clashing_columns

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_text(prefix, n_words=2000):
    return " ".join(f"{prefix}{i}" for i in range(n_words))


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return tmp_path


def test_each_stage_processes_previous_stage_output(spark, folder, scratch):
    rows = [
        (1, make_text("a"), "first"),
        (1, make_text("a"), "first"),
        (2, make_text("a").replace(" ", "\n"), "first"),
        (3, make_text("a") + " and more", "first"),
        (4, "you stupid idiot", "first"),
        (5, make_text("b"), "second"),
        (None, make_text("c", 4000), None),
        (6, None, "second"),
        (7, "", "second"),
    ]
    docs = table(
        spark,
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
        DOCS_SCHEMA,
    )
    docs = with_clashing_columns(docs, "copies", "repeat", "ids")
    docs.write.parquet(str(folder / "documents.parquet"))
    columns, id_counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = scratch.save(stage(spark, docs, str(folder)))
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert id_counts_by_stage == {
        "toxicity": Counter([1, 1, 2, 3, 5, None, 6, 7]),
        "exact_dedup": Counter([1, 3, 5, None, 6]),
        "simhash_near_dedup": Counter([1, 5, None, 6]),
        "mix_sources": Counter([1, 1, 5, 5, None]),
        "bpe_encode": Counter([1, 1, 5, 5, None]),
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0 for row in docs.collect()
    )


def test_mix_sources_treats_duplicate_rows_as_one_document(spark, folder):
    docs = table(spark, [(1, "two words", "en", "only", 9)] * 3, DOCS_SCHEMA)
    assert corpus_pipeline.mix_sources(spark, docs, str(folder)).collect() == docs.take(
        2
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, [], DOCS_SCHEMA).write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
