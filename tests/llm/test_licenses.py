"""Tests for license scanning. All license notices, including the modified ones, are synthetic."""

import random
import re

import pytest

from adtally.llm import queries
from adtally.llm.license_templates import KEY_PHRASES, Template
from adtally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    to_sorted_tuples,
    uses_python_udf,
    sample_rows,
    table,
    with_clashing_columns,
)

TERMS = [f"term{i}" for i in range(20)]


def reference_summary(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for label, phrase, _ in KEY_PHRASES
        for phrase_words in [phrase.split()]
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_merges_adjacent_diagonals_and_scores_by_edit_distance(spark):
    texts = {
        1: ["x", *TERMS, "y"],
        2: ["x", "x", *TERMS[:7], "new", "words", *TERMS[7:14], *TERMS[15:], "y"],
        3: [*TERMS[:10], "other", *TERMS[11:]],
        4: TERMS + TERMS,
        5: TERMS[2:],
        6: [*TERMS[:12], *"abcdefgh"],
        7: TERMS[10:] + TERMS[:10],
    }
    docs = table(spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()])
    matches = scan_licenses(docs, [Template("made-up", " ".join(TERMS))])
    assert not uses_python_udf(matches)
    assert to_sorted_tuples(
        matches.select("doc_id", "start", "length", "similarity")
    ) == [
        (1, 1, 20, 1.0),
        (2, 2, 21, 0.85),
        (3, 0, 20, 0.95),
        (4, 0, 20, 1.0),
        (4, 20, 20, 1.0),
        (5, 0, 18, 0.9),
    ]


def test_scan_handles_edge_case_rows(unbroadcast):
    rows = [
        (1, None),
        (2, ""),
        (None, "CC-BY"),
        (3, "cc by, cc by"),
        (3, "cc by, cc by"),
        (4, "filler " * 200_000 + "All Rights\nReserved"),
        (5, "cc byé acc by all rights"),
        (6, "Licensed under an Apache License, Version 2.0"),
    ]
    matches = scan_licenses(
        with_clashing_columns(
            table(unbroadcast, rows), "at", "template", "label", "start"
        )
    )
    assert to_sorted_tuples(matches.select("doc_id", "label", "start")) == [
        (None, "cc-by", 0),
        (3, "cc-by", 0),
        (3, "cc-by", 2),
        (4, "reserved", 200_000),
        (6, "apache-2.0", 0),
    ]


def test_texts_with_same_id_are_matched_independently(spark):
    rows = [
        (doc_id, " ".join(["x"] * offset + TERMS))
        for doc_id in (None, 1)
        for offset in (0, 3, 6, 9)
    ]
    matches = scan_licenses(table(spark, rows), [Template("made-up", " ".join(TERMS))])
    assert to_sorted_tuples(
        matches.select("doc_id", "start", "length", "similarity")
    ) == [(doc_id, offset, 20, 1.0) for doc_id in (None, 1) for offset in (0, 3, 6, 9)]


def test_verification_is_case_insensitive_for_ascii_only(spark):
    docs = table(spark, [(1, "LIBRE été"), (2, "libre ÉTÉ")])
    assert to_sorted_tuples(
        scan_licenses(docs, [Template("made-up", "Libre été", 1.0)]).select("doc_id")
    ) == [(1,)]


def test_empty_input_returns_no_rows_and_empty_template_raises(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="need words"):
        scan_licenses(table(spark, []), [Template("made-up", "...")])


def test_license_summary_matches_naive_key_phrase_search(spark, samples, tmp_path):
    rng = random.Random(0)
    parts = [
        "cc",
        "CC",
        "by",
        "general public",
        "License",
        "all",
        "rights reserved",
        "é",
        "🙂",
        "_",
        "\x7f",
    ]
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in sample_rows(samples / "sf0.01", "documents")
    ]
    rows += [
        (-i, rng.choice(" -\n").join(rng.choices(parts, k=40))) for i in range(3, 100)
    ]
    rows += [
        (-1, None),
        (-2, "Licensed under CC BY-NC 4.0. Released under the MIT License."),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = to_sorted_tuples(queries.license_summary(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == [
        reference_summary(*row) for row in to_sorted_tuples(rows)
    ]
    assert [row[6:] for row in actual if row[0] in (-2, -1)] == [
        ("cc-by,cc-by-nc,mit", 1.0),
        ("", 0.0),
    ]
