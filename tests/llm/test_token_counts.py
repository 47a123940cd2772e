import pytest
from pyspark.sql import functions as F

from adtally.llm.text import word_count
from adtally.llm.token_counts import (
    TOTALS_SCHEMA,
    TokenRollup,
    build_delete_deltas,
    count_document_tokens,
    build_insert_deltas,
    build_update_deltas,
)
from adtally.sources.files import Location
from tests.llm.corpora import to_sorted_tuples, table, with_clashing_columns

DOCS_SCHEMA = "doc_id bigint, source string, lang string, text string"
COUNTS_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def make_counts_df(spark, *rows):
    return with_clashing_columns(table(spark, rows, COUNTS_SCHEMA), "n_docs")


def test_applies_inserts_deletes_and_updates_once_per_batch_id(spark, rollup):
    first = (1, "web", "en", "v1", 10)
    second = (2, "web", "en", "v1", 20)
    third = (3, "books", "de", "v1", 5)
    assert rollup.totals().collect() == []
    assert rollup.commit(
        build_insert_deltas(make_counts_df(spark, first, second, third)), 7
    )
    assert rollup.commit(build_delete_deltas(make_counts_df(spark, third)), 3)
    updated_counts = make_counts_df(
        spark, (1, "web", "en", "v1", 12), (2, "web", "fr", "v2", 18)
    )
    assert rollup.commit(
        build_update_deltas(make_counts_df(spark, first, second), updated_counts),
        "recount-3",
    )
    assert not rollup.commit(build_insert_deltas(make_counts_df(spark, first)), 7)
    assert to_sorted_tuples(rollup.totals()) == [
        ("web", "en", "v1", 1, 12),
        ("web", "fr", "v2", 1, 18),
    ]
    assert rollup.batch_ids() == ["7", "3", "recount-3"]


def test_counts_tokens_in_edge_case_documents(spark, rollup):
    rows = [
        (None, None, None, "a b"),
        (None, None, None, "a b"),
        (1, "s", "en", None),
        (2, "s", "en", "w " * 300_000),
    ]
    docs = with_clashing_columns(table(spark, rows, DOCS_SCHEMA), "tokenizer")
    tokenizers = {"words": word_count("text"), "chars": F.length("text")}
    rollup.commit(
        build_insert_deltas(count_document_tokens(docs.limit(0), tokenizers)), "empty"
    )
    rollup.commit(build_insert_deltas(count_document_tokens(docs, tokenizers)), "odd")
    assert to_sorted_tuples(rollup.totals()) == [
        (None, None, "chars", 2, 6),
        (None, None, "words", 2, 4),
        ("s", "en", "chars", 2, 600_000),
        ("s", "en", "words", 2, 300_000),
    ]


def test_invalid_or_interrupted_commit_leaves_state_unchanged(
    spark, rollup, monkeypatch
):
    def fail_publish(*_):
        raise OSError("stopped for the test")

    counts = make_counts_df(spark, (1, "web", "en", "v1", 10))
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(build_delete_deltas(counts), 1)
    with pytest.raises(ValueError, match="batch id"):
        rollup.commit(build_insert_deltas(counts), "../1")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "publish_as", fail_publish)
        rollup.commit(build_insert_deltas(counts), 1)
    assert rollup.commit(build_insert_deltas(counts), 1)
    assert to_sorted_tuples(rollup.totals()) == [("web", "en", "v1", 1, 10)]


def test_stream_replay_is_idempotent(spark, rollup, tmp_path):
    build_insert_deltas(
        make_counts_df(spark, (1, "web", "en", "v1", 10))
    ).write.parquet(str(tmp_path / "changes"))
    for attempt in ("first", "second"):
        stream = spark.readStream.schema(TOTALS_SCHEMA).parquet(
            str(tmp_path / "changes")
        )
        writer = stream.writeStream.trigger(availableNow=True).foreachBatch(
            rollup.commit
        )
        writer.start(checkpointLocation=str(tmp_path / attempt)).awaitTermination()
    assert to_sorted_tuples(rollup.totals()) == [("web", "en", "v1", 1, 10)]
