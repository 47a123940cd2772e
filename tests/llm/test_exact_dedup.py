import hashlib

import duckdb
import pytest

from adtally.llm import queries
from adtally.llm.definitions import EXACT_COPIES_SQL
from adtally.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    to_sorted_tuples,
    uses_python_udf,
    table,
    with_clashing_columns,
)

LONG_TEXT = "word " * 300_000
EDGE_CASE_DOCS = [
    (5, "a  b"),
    (3, "a\t\r\n\x0b\x0c b"),
    (4, "a\nb"),
    (None, "a b"),
    (6, " a b"),
    (7, "A b"),
    (8, "a\u00a0b"),
    (10, None),
    (9, ""),
    (11, "twice"),
    (11, "twice"),
    (12, LONG_TEXT + "x"),
    (13, LONG_TEXT + "y"),
    (14, LONG_TEXT + " y"),
    (None, "nameless"),
]


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_edge_case_results_are_unaffected_by_hash_collisions(unbroadcast, hash_bytes):
    result_df = find_exact_duplicates(
        with_clashing_columns(table(unbroadcast, EDGE_CASE_DOCS)), hash_bytes=hash_bytes
    )
    assert not uses_python_udf(result_df)
    rows = to_sorted_tuples(result_df)
    assert [row[:4] for row in rows] == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 3, 4, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (9, 9, 2, True),
        (10, 9, 2, False),
        (11, 11, 2, True),
        (11, 11, 2, True),
        (12, 12, 1, True),
        (13, 13, 2, True),
        (14, 13, 2, False),
    ]
    assert rows[2][4] == hashlib.sha256(b"a b").digest()


def test_resolves_hash_collisions_in_large_groups_by_full_text(spark):
    texts = ["common" if i % 3 == 0 else f"text {i % 500}" for i in range(3000)]
    result_df = find_exact_duplicates(
        table(spark, list(enumerate(texts))), hash_bytes=1
    ).select("doc_id", "keep_id", "group_size")
    assert to_sorted_tuples(result_df) == [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = with_clashing_columns(table(spark, EDGE_CASE_DOCS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = to_sorted_tuples(deduplicated_df)
    assert [row[0] for row in rows] == [None, 3, 6, 7, 8, 9, 11, 12, 13]
    assert all(row[:2] in EDGE_CASE_DOCS and set(row[2:]) == {"extra"} for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(table(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, samples):
    sf_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(sf_dir / "documents.parquet")).create_view(
            "documents"
        )
        assert to_sorted_tuples(
            queries.exact_copies(spark, str(sf_dir))
        ) == to_sorted_tuples(connection.sql(EXACT_COPIES_SQL).fetchall())
