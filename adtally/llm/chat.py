"""Format and parse chat transcripts with a loss mask, using only native Spark expressions.

A turn is ``<turn>ROLE<text>MESSAGE</turn>`` followed by a newline. Consecutive messages from the same
role merge into one turn, each prefixed with ``<text>``. In roles and messages, ``&`` and ``<`` are
escaped as entities, so content cannot be mistaken for a marker and every transcript round-trips exactly.

No aggregation group holds more than one segment of messages. Longer conversations are indexed across
tasks and formatted in segments, which concatenate to the same text regardless of segment size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.spread import with_exclusive_prefix_sum
from adtally.llm.text import null_to_empty
from adtally.operators.joins import split_by_bloom_filter
from adtally.sources.scratch import ScratchDir

OPEN_TURN = "<turn>"
OPEN_TEXT = "<text>"
CLOSE_TURN = "</turn>\n"

TURNS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )


def unescape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&")
    )


def _merge_same_role(messages: Column) -> Column:
    """Merge ordered messages into turns, each with a ``role`` and its consecutive ``texts``."""

    def append_message(turns: Column, message: Column) -> Column:
        def make_turn(texts: Column) -> Column:
            return F.struct(message["role"].alias("role"), texts.alias("texts"))

        last_turn = F.try_element_at(turns, F.lit(-1))
        merged_turn = make_turn(F.array_append(last_turn["texts"], message["text"]))
        return F.when(
            last_turn["role"] == message["role"],
            F.array_append(F.slice(turns, 1, F.size(turns) - 1), merged_turn),
        ).otherwise(F.array_append(turns, make_turn(F.array(message["text"]))))

    return F.aggregate(messages, F.array().cast(TURNS_SCHEMA), append_message)


def _render_turn_parts(turn: Column, loss_role: str) -> Column:
    """Return a turn's markers and escaped messages in order, as structs of ``text`` and a ``loss`` mask flag."""

    def make_part(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(loss).alias("loss"))

    body = F.transform(
        turn["texts"],
        lambda text: F.array(
            make_part(F.lit(OPEN_TEXT)),
            make_part(escape(text), turn["role"] == loss_role),
        ),
    )
    header = make_part(F.concat(F.lit(OPEN_TURN), escape(turn["role"])))
    return F.concat(
        F.array(header), F.flatten(body), F.array(make_part(F.lit(CLOSE_TURN)))
    )


def _loss_spans(parts: Column) -> Column:
    def accumulate_spans(acc: Column, part: Column) -> Column:
        length = F.length(part["text"])
        span = F.struct(acc["chars"].alias("start"), length.alias("length"))
        spans = F.when(part["loss"], F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct((acc["chars"] + length).alias("chars"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("chars"), F.array().cast(SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(parts, initial, accumulate_spans, lambda acc: acc["spans"])


def _split_into_segments(
    messages: DataFrame, segment_size: int, scratch: ScratchDir
) -> DataFrame:
    """Split conversations into segments of ``segment_size`` messages, with the roles just ``before`` and ``after``."""
    message_counts = messages.groupBy(
        F.struct("conv_id").alias("conversation"), "message"
    ).agg(F.count("*").alias("copies"))
    range_partitioned = message_counts.repartitionByRange("conversation", "message")
    with_partition_id = scratch.save(
        range_partitioned.withColumn("stripe", F.spark_partition_id())
    )
    indexed = with_exclusive_prefix_sum(
        with_partition_id,
        "first",
        F.col("copies"),
        ["conversation"],
        F.col("stripe"),
        ["message"],
    )

    start = F.col("first")
    end = F.col("first") + F.col("copies")
    segment_start = F.col("segment") * segment_size
    segment_end = (F.col("segment") + 1) * segment_size
    # A message at a boundary is also sent to the adjacent segment, with zero copies, to provide its role.
    segment_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(segment_size))
            for pos in (F.greatest(start - 1, F.lit(0)), end)
        )
    )
    copies = F.array_repeat(
        "message",
        (F.least(end, segment_end) - F.greatest(start, segment_start)).cast("int"),
    )

    def get_role_at(position: Column) -> Column:
        return F.max(
            F.when((start <= position) & (position < end), F.col("message.role"))
        )

    return (
        indexed.withColumn("segment", F.explode(segment_ids))
        .groupBy("conversation.conv_id", "segment")
        .agg(
            F.flatten(F.collect_list(copies)).alias("messages"),
            get_role_at(segment_start - 1).alias("before"),
            get_role_at(segment_end).alias("after"),
        )
        .filter(F.size("messages") > 0)
    )


def _format_segments(segments: DataFrame, loss_role: str) -> DataFrame:
    """Format segments as transcripts. A turn that spans segments is opened in the first and closed in the last."""
    turns = _merge_same_role(F.col("messages"))
    parts = F.flatten(
        F.transform(turns, lambda turn: _render_turn_parts(turn, loss_role))
    )
    skip_open_tag = (
        F.element_at("messages.role", 1).eqNullSafe(F.col("before")).cast("int")
    )
    skip_close_tag = (
        F.element_at("messages.role", -1).eqNullSafe(F.col("after")).cast("int")
    )
    return (
        segments.withColumn("messages", F.sort_array("messages"))
        .withColumn("pieces", parts)
        .withColumn(
            "pieces",
            F.slice(
                "pieces",
                1 + skip_open_tag,
                F.size("pieces") - skip_open_tag - skip_close_tag,
            ),
        )
        .select(
            "conv_id",
            "segment",
            F.array_join("pieces.text", "").alias("transcript"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def format_chats(
    messages: DataFrame, loss_role: str = "assistant", segment_messages: int = 512
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts.

    Returns ``conv_id``, ``segment`` (0-based), ``transcript`` and ``loss_spans``: the ``start`` (0-based)
    and ``length``, in code points, of each ``loss_role`` message. A conversation produces one row per
    ``segment_messages`` messages, so very long ones are distributed across tasks without truncation.
    Concatenating transcripts by ``segment`` gives the full conversation; a turn may span several segments.

    Messages are ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept. A null role
    or text is treated as empty, and messages are never truncated. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    if segment_messages < 1:
        raise ValueError("segment_messages must be positive")
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        F.col("turn").cast("bigint").alias("turn"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    normalized = messages.select("conv_id", message.alias("message"))
    scratch = ScratchDir(messages.sparkSession)

    def to_single_segment(df: DataFrame) -> DataFrame:
        null_role = F.lit(None).cast("string")
        conversations = df.groupBy("conv_id").agg(
            F.collect_list("message").alias("messages")
        )
        return conversations.withColumns(
            {"segment": F.expr("0L"), "before": null_role, "after": null_role}
        )

    message_counts = normalized.groupBy("conv_id").count()
    long_conv_ids = scratch.save(
        message_counts.filter(F.col("count") > segment_messages).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return _format_segments(to_single_segment(normalized), loss_role)
    long_convs, short_convs = split_by_bloom_filter(normalized, long_conv_ids)
    return _format_segments(
        to_single_segment(short_convs).unionByName(
            _split_into_segments(long_convs, segment_messages, scratch)
        ),
        loss_role,
    )


def parse_messages(transcript: Column) -> Column:
    """Parse a complete transcript into the original ``role`` and ``text`` of each message."""

    def parse_turn(fields: Column) -> Column:
        role = unescape(F.substr(fields[0], F.lit(len(OPEN_TURN) + 1)))
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    turns = F.transform(
        F.split(transcript, CLOSE_TURN), lambda turn: F.split(turn, OPEN_TEXT)
    )
    return F.flatten(F.transform(turns, parse_turn))


def extract_loss_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""
    span_texts = F.transform(
        loss_spans, lambda span: F.substr(transcript, span["start"] + 1, span["length"])
    )
    return unescape(F.array_join(span_texts, ""))
