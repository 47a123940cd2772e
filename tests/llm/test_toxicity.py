"""Tests for toxicity filtering. The insults and obfuscated spellings are synthetic test data."""

import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from adtally.llm import corpus, queries
from adtally.llm.lexicon import ENGLISH, Lexicon, Matcher, fold
from adtally.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpora import (
    to_sorted_tuples,
    sample_rows,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You 1d10t!", "you idiot"),
        ("іdіоt", "idiot"),
        ("ＩＤＩＯＴ", "idiot"),
        ("id\u200bio\u0336t", "idiot"),
        ("$tup!d lo5er", "stupid loser"),
        ("moron$$$ (moron) !!!moron", "moron moron moron"),
        ("It costs $455, in 2017!", "it costs 455 in 2017"),
        ("Été", "été"),
        (None, ""),
    ],
)
def test_fold_normalizes_obfuscated_text_and_preserves_numbers(text, folded):
    assert fold(text) == folded.split()


@given(st.lists(st.sampled_from(["a", "b", "ab", "abc", "c"]), max_size=12))
def test_matcher_agrees_with_naive_search(words):
    entries = ["a", "a b", "ab*", "b"]
    exception = ["b", "c"]
    exception_starts = {
        pos for pos in range(len(words)) if words[pos : pos + 2] == exception
    }
    expected = [
        entry_idx
        for pos, word in enumerate(words)
        for entry_idx, entry in enumerate(entries)
        if pos not in exception_starts
        and (entry in (word, " ".join(words[pos : pos + 2])) or entry == f"{word[:2]}*")
    ]
    assert sorted(
        Matcher(Lexicon(dict.fromkeys(entries, 1), ["b c"])).find(words)
    ) == sorted(expected)


def test_scores_decrease_with_length_and_ignore_exception_phrases(spark):
    lexicon = Lexicon({"scum": 2.0}, ["pond scum"])
    texts = ["word " * 99 + "5cum", "word " * 299 + "scum"]
    texts += ["pond scum", "pond scum " * 49 + "you scum", "scumble", "", None]
    scores = table(spark, list(enumerate(texts))).select(
        "doc_id", score_toxicity("text", lexicon)
    )
    assert [score for _, score in to_sorted_tuples(scores)] == pytest.approx(
        [0.5, 1 / 3, 0, 0.5, 0, 0, 0]
    )


def test_drops_only_toxic_rows_regardless_of_match_position(spark):
    rows = [(1, None), (None, "fine"), (2, ""), (2, ""), (3, "you stupid m0r0n")]
    rows.append((4, "ok " * 100_000 + "idiot " * 2000))
    docs = with_clashing_columns(table(spark, rows), "score")
    filtered_docs = drop_toxic(docs)
    assert filtered_docs.columns == docs.columns
    assert [row[0] for row in to_sorted_tuples(filtered_docs)] == [None, 1, 2, 2]
    assert drop_toxic(table(spark, []), Lexicon({})).collect() == []


def test_learns_stems_and_their_exceptions(spark):
    def make_text(doc_id):
        filler = " ".join(
            f"w{chr(97 + (doc_id * step) % 23)}{chr(97 + doc_id // 23)}"
            for step in range(30)
        )
        return f"{filler} " + (
            f"zorb{chr(97 + doc_id % 26)}x " * 3
            if doc_id % 5 == 0
            else "zorb" * (doc_id % 11 == 0)
        )

    docs = table(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)] + [(300, None)]
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(301)]
        + [(None, 1), (7, None)],
        LABELS_SCHEMA,
    )
    unseen_docs = table(
        spark, [(0, "zorbling and zorbish"), (1, "zorb zorb zorb"), (2, make_text(1))]
    )
    assert to_sorted_tuples(
        drop_toxic(unseen_docs, learn_lexicon(docs, labels)).select("doc_id")
    ) == [(1,), (2,)]


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    docs = [
        (doc_id, f"zorb zorb {doc_id}" if doc_id % 2 else f"fine text {doc_id}")
        for doc_id in held_out_ids
    ]
    table(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    table(
        spark, [(doc_id, doc_id % 2) for doc_id in held_out_ids], LABELS_SCHEMA
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus.train_toxicity_lexicon(spark, str(tmp_path)) == ENGLISH


def test_toxicity_scores_have_high_recall_and_precision_on_held_out_documents(
    spark, samples
):
    labels = {
        row["doc_id"]: row["toxic"] for row in sample_rows(samples / "sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
