"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from adtally.llm import corpus
from adtally.llm.chat import format_chats, extract_loss_text, parse_messages
from adtally.llm.queries import transcript_digests
from tests.llm.corpora import (
    to_sorted_tuples,
    uses_python_udf,
    sample_rows,
    table,
    with_clashing_columns,
)

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    normalized_rows = to_sorted_tuples(
        [
            (conv_id, turn is None, turn, role or "", text or "")
            for conv_id, turn, role, text in rows
        ]
    )
    for conv_id, group in groupby(normalized_rows, lambda row: row[0]):
        messages = [row[3:] for row in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256_hex(
            "".join(f"{role}\n{text}\n" for role, text in messages)
        ), len(loss_text), sha256_hex(loss_text)


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 2, "assistant", "1 < 2"),
        (1, 0, "user", "Hi 🙂"),
        (1, 3, "assistant", "</turn>"),
        (1, 1, "user", None),
    ]
    chats = format_chats(table(spark, rows, MESSAGES_SCHEMA))
    assert not uses_python_udf(chats)
    (chat,) = chats.collect()
    assert chat.transcript.splitlines(keepends=True) == [
        "<turn>user<text>Hi 🙂<text></turn>\n",
        "<turn>assistant<text>1 &lt; 2<text>&lt;/turn></turn>\n",
    ]
    assert [
        chat.transcript[start : start + length] for start, length in chat.loss_spans
    ] == ["1 &lt; 2", "&lt;/turn>"]


def test_random_control_strings_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "<text>",
        "</turn>\n",
        "&lt;",
        "&amp;",
        "&",
        "lt;",
        "<",
        "\\",
        "\n",
        "é",
        "🙂",
        "assistant",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    rows = [
        (i // 8, i % 8, rng.choice(["user", "assistant", random_text()]), random_text())
        for i in range(1600)
    ]
    transcript = F.col("transcript")
    spans = F.col("loss_spans")
    chats = format_chats(table(spark, rows, MESSAGES_SCHEMA))
    for conv_id, messages, loss_text in chats.select(
        "conv_id", parse_messages(transcript), extract_loss_text(transcript, spans)
    ).collect():
        expected_messages = [row[2:] for row in rows[8 * conv_id : 8 * conv_id + 8]]
        assert list(map(tuple, messages)) == expected_messages
        assert loss_text == "".join(
            text for role, text in expected_messages if role == "assistant"
        )


def test_preserves_edge_case_rows_and_very_long_conversations(spark):
    rows = [
        (None, 0, "user", "no conversation"),
        (1, None, "assistant", "no turn"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, -600, "assistant", "<&" * 500_000),
        *(
            (2, turn, "assistant" if turn % 3 else "user", str(turn))
            for turn in range(5000)
        ),
    ]
    chats = format_chats(
        with_clashing_columns(
            table(spark, rows, MESSAGES_SCHEMA), "segment", "message", "pieces"
        )
    )
    assert chats.filter("conv_id = 2").count() == 10
    assert to_sorted_tuples(transcript_digests(chats).drop("formatted_chars")) == list(
        reference_digests(rows)
    )


@pytest.mark.parametrize("size", [1, 7])
def test_segments_respect_size_limit_and_concatenate_to_full_transcript(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(size)
    rows = [
        *(
            (1, turn, rng.choice(["user", "assistant"]), f"<{turn}")
            for turn in range(70)
        ),
        *((2, 0, rng.choice(["user", "assistant"]), str(i)) for i in range(50)),
        *[(None, None, "assistant", "again")] * 40,
        (None, 3, None, None),
        (3, 0, "user", "far"),
        (3, 10**12, "user", "apart"),
    ]
    messages = table(session, rows, MESSAGES_SCHEMA)
    segments = to_sorted_tuples(format_chats(messages, segment_messages=size))
    assert max(transcript.count("<text>") for _, _, transcript, _ in segments) == size
    full_chats = to_sorted_tuples(format_chats(messages))
    assert [chat[0] for chat in full_chats] == [None, 1, 2, 3]
    for conv_id, _, transcript, spans in full_chats:
        conv_segments = [segment for segment in segments if segment[0] == conv_id]
        assert [index for _, index, _, _ in conv_segments] == list(
            range(len(conv_segments))
        )
        assert "".join(text for _, _, text, _ in conv_segments) == transcript
        loss_texts = [
            text[start : start + length]
            for _, _, text, segment_spans in conv_segments
            for start, length in segment_spans
        ]
        assert loss_texts == [
            transcript[start : start + length] for start, length in spans
        ]


def test_empty_input_returns_no_rows(spark):
    assert (
        transcript_digests(format_chats(table(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )


def test_sample_conversations_round_trip(spark, samples):
    rows = [
        tuple(row.values()) for row in sample_rows(samples / "sf0.01", "conversations")
    ]
    digests = transcript_digests(
        format_chats(corpus.read(spark, str(samples / "sf0.01"), "conversations"))
    )
    assert to_sorted_tuples(digests.drop("formatted_chars")) == list(
        reference_digests(rows)
    )
