import hashlib
import os
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm import bpe, corpus, queries
from tests.llm.corpora import (
    to_sorted_tuples,
    sample_rows,
    table,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u3000aé1!",
    "  ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(exclude_categories=["Cs"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{corpus.TOKENIZER}.json")
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(["skipped", *texts], pa.binary())[1:])
    assert ids.to_pylist() == [encode_token_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_pretokenize_matches_reference_tokenizer_for_all_code_points(library):
    for block_start in range(0, sys.maxunicode, 2048):
        if block_start != 0xD800:
            text = "".join(
                f"a{chr(code_point)}1"
                for code_point in range(block_start, block_start + 2048)
            )
            spans = (span for _, span in library.pre_tokenizer.pre_tokenize_str(text))
            assert bpe.pretokenize(text) == [text[start:end] for start, end in spans]


def test_word_cache_is_bounded_and_does_not_affect_results(library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 5)
    vocabulary = corpus.load_vocabulary()
    for start in range(0, 100, 10):
        text = " ".join(map(str, range(start, start + 20)))
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            encode_token_ids(library, text)
        ]
        assert len(vocabulary.remembered) <= 25


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="only byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")


def test_edge_case_rows_round_trip_and_preserve_extra_columns(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "SLICE_SIZE", 1000)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice")] * 2,
        (4, "ab" * 100_000),
        (5, "a word " * 50_000),
    ]
    docs = with_clashing_columns(table(spark, rows), "ids")
    encoded = bpe.encode(docs, vocabulary)
    assert to_sorted_tuples(encoded.select("doc_id", "ids")) == [
        (doc_id, encode_token_ids(library, text)) for doc_id, text in rows
    ]
    decoded = bpe.decode(encoded, vocabulary).select("doc_id", "text", "`a.b`")
    assert to_sorted_tuples(decoded) == [
        (doc_id, text or "", "extra") for doc_id, text in rows
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    encoded = table(
        spark,
        [(1, None), (2, []), (3, [None, -1, 64, 99_999])],
        "doc_id bigint, ids array<int>",
    )
    assert to_sorted_tuples(bpe.decode(encoded, vocabulary)) == [
        (1, ""),
        (2, ""),
        (3, "a"),
    ]
    assert bpe.encode(table(spark, []), vocabulary).collect() == []


def test_query_matches_reference_tokenizer(spark, samples, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc["doc_id"], encode_token_ids(library, doc["text"]))
        for doc in sample_rows(samples / "sf0.01", "documents")
    ]
    assert to_sorted_tuples(
        queries.token_round_trip(spark, str(samples / "sf0.01"))
    ) == sorted(
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    )
