"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks of equal token count. The
van der Corput sequence, mapped through the sources' cumulative weights, assigns a source to each
slot of the mix, and a source's n-th slot holds its n-th block. Any contiguous range of the mix
therefore approximates the target weights.

Scheduling shuffles only ids and sizes. Offsets come from striped prefix sums, so no task holds an entire source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.spread import (
    salted_join,
    keep_representatives,
    with_exclusive_prefix_sum,
)
from adtally.operators.joins import join_null_safe
from adtally.sources.scratch import ScratchDir

STRIPE_BITS = 12

# Bin size that turns the range join between sequence points and sources into an equi-join.
BLOCKS_PER_RUN = 4096


def _div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _distinct_documents(sizes: DataFrame) -> DataFrame:
    return sizes.select(
        "doc",
        "source",
        F.greatest(F.col("size").cast("bigint"), F.lit(0)).alias("size"),
    ).distinct()


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_epochs: float = 1.0
) -> DataFrame:
    """Return the ``source_size`` and ``target`` token count for each ``source``.

    ``sizes`` has ``doc``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``. A total of
    ``budget`` times the corpus size is allocated by weight. Each target is capped at ``max_epochs`` times
    its source's size, and the excess is redistributed to the other sources until none exceeds its cap.

    Null is a valid source. Missing, null or negative weights and sizes are treated as zero. If a source
    has multiple weights, the maximum is used. Duplicate rows count once.
    """
    source_sizes = (
        _distinct_documents(sizes)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"))
    )
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = ScratchDir(sizes.sparkSession).save(
        join_null_safe(source_sizes, source_weights, ["source"], "left")
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= tokens_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * tokens_per_weight, cap).alias("target"),
            )
        tokens_per_weight = next_rate


def _schedule_blocks(quotas: DataFrame, block_tokens: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of each ``stream``.

    Scaled by 2^k, the first 2^k van der Corput points are the bit-reversed slot numbers. They form a
    permutation, so weighting each source by its block count gives it exactly one slot per block.
    """
    block_counts = quotas.select(
        "stream",
        _div(F.col("quota") + (block_tokens - 1), block_tokens).alias("blocks"),
    )
    num_bits = max(
        1, ((block_counts.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length()
    )
    stream_stripe = F.shiftrightunsigned(F.xxhash64("stream"), 64 - STRIPE_BITS)
    first = F.col("first")
    last = F.col("first") + F.col("blocks") - 1
    runs = with_exclusive_prefix_sum(
        block_counts, "first", F.col("blocks"), [], stream_stripe, ["stream"]
    ).withColumn(
        "run",
        F.explode(F.sequence(_div(first, BLOCKS_PER_RUN), _div(last, BLOCKS_PER_RUN))),
    )
    point = F.conv(F.reverse(F.lpad(F.bin("id"), num_bits, "0")), 2, 10).cast("bigint")
    slots = (
        quotas.sparkSession.range(1 << num_bits)
        .select(F.col("id").alias("slot"), point.alias("point"))
        .join(
            runs,
            (_div(F.col("point"), BLOCKS_PER_RUN) == F.col("run"))
            & F.col("point").between(first, last),
        )
        .select("stream", "slot")
    )
    slot_stripe = F.shiftright("slot", max(0, num_bits - STRIPE_BITS))
    return with_exclusive_prefix_sum(
        slots, "block", F.lit(1), ["stream"], slot_stripe, ["slot"]
    )


def _build_blocks(
    documents: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the document spans in each ``block`` of each ``stream``, reshuffling the documents every epoch."""
    last_epoch = F.call_function("div", F.col("quota") - 1, F.col("source_size"))
    epoch_docs = (
        salted_join(documents, quotas, "stream", ["doc"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc"))
    )
    stripe = F.shiftleft("epoch", STRIPE_BITS) + F.shiftrightunsigned(
        "draw", 64 - STRIPE_BITS
    )
    doc_offsets = with_exclusive_prefix_sum(
        epoch_docs, "begin", F.col("size"), ["stream"], stripe, ["draw", "doc", "size"]
    )

    begin = F.col("begin")
    end = F.least(F.col("begin") + F.col("size"), "quota")
    block_begin = F.col("block") * block_tokens
    span_begin = F.greatest(begin, block_begin)
    span_end = F.least(end, block_begin + block_tokens)
    return (
        doc_offsets.filter(begin < end)
        .withColumn(
            "block",
            F.explode(
                F.sequence(_div(begin, block_tokens), _div(end - 1, block_tokens))
            ),
        )
        .withColumns(
            {
                "offset": span_begin - block_begin,
                "start": span_begin - begin,
                "length": span_end - span_begin,
            }
        )
    )


def mix(
    sizes: DataFrame, targets: DataFrame, block_tokens: int = 2048, seed: int = 0
) -> DataFrame:
    """Return the mix as document spans, to be read in order of ``slot``, then ``offset`` within the slot.

    A span covers ``length`` tokens from token ``start`` of ``doc``, which may be of any orderable type; it
    also includes ``source``, ``size`` and ``epoch``. Each source contributes its target, rounded to a whole
    token, so only its last block can be partial and only its last document truncated. Documents are sampled
    without replacement within an epoch. Slot numbers are not contiguous. The mix is deterministic for a given seed.

    Null ids and sources are valid values. Documents of null or zero size produce no spans, and long
    documents span multiple blocks. Duplicate rows count once, other columns are ignored, and empty
    input returns no rows.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")
    # Wrap the source in a struct to make the join key null-safe.
    stream = F.struct("source").alias("stream")
    quotas = targets.select(
        stream, "source_size", F.round("target").cast("bigint").alias("quota")
    )
    quotas = quotas.filter((F.col("quota") > 0) & (F.col("source_size") > 0))
    documents = (
        _distinct_documents(sizes)
        .filter(F.col("size") > 0)
        .select("doc", "size", stream)
    )
    spans = _build_blocks(documents, quotas, block_tokens, seed).join(
        _schedule_blocks(quotas, block_tokens), ["stream", "block"]
    )
    return spans.select(
        "slot", "offset", "doc", "stream.source", "size", "epoch", "start", "length"
    )


def count_sampled_tokens(
    sizes: DataFrame, targets: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return each ``doc`` with its ``source``, ``size``, ``source_size``, ``target`` and sampled token count (``taken``)."""
    zero_counts = _distinct_documents(sizes).withColumn("length", F.lit(0))
    span_lengths = spans.select(zero_counts.columns).union(zero_counts)
    doc_totals = span_lengths.groupBy("doc", "source", "size").agg(
        F.sum("length").alias("taken")
    )
    stream = F.struct("source").alias("stream")
    quotas = targets.select(stream, "source_size", "target")
    return salted_join(doc_totals.select("*", stream), quotas, "stream", ["doc"]).drop(
        "stream"
    )


def _document_key(id_col: str, text_col: str) -> Column:
    content = F.struct("source", F.xxhash64(text_col).alias("text"))
    return F.struct(F.col(id_col).alias("id"), content.alias("content"))


def compute_document_sizes(
    docs: DataFrame, size: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc``, ``source`` and ``size`` for each row. Rows with the same id, source and text share a ``doc`` key."""
    return docs.select(
        _document_key(id_col, text_col).alias("doc"), "source", size.alias("size")
    )


def select_mixed_documents(
    docs: DataFrame,
    sizes: DataFrame,
    spans: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once for every time it is sampled in ``spans``.

    ``sizes`` is the ``compute_document_sizes`` output that ``spans`` was built from. Texts are never
    truncated: a source's final, partially sampled document is included if at least half of it is sampled.
    Texts go through one shuffle. Each partition holds a random subset of the documents in mix order, so
    in every output file the sources are interleaved and repeats are an epoch apart.

    Rows are deduplicated before that shuffle. Null ids and sources are valid values, null and empty
    texts are never sampled, and empty input returns no rows.
    """
    doc_key = _document_key(id_col, text_col)
    positions = (
        spans.groupBy("doc", "epoch", "size")
        .agg(
            F.sum("length").alias("taken"),
            F.min(F.struct("slot", "offset")).alias("place"),
        )
        .filter(2 * F.col("taken") >= F.col("size"))
        .select("doc", "place")
    )
    deduplicated = keep_representatives(
        docs, id_col, doc_key["content"], sizes.select("doc.*", F.lit(True))
    )
    return (
        deduplicated.select(doc_key.alias("doc"), F.struct("*").alias("row"))
        .join(ScratchDir(docs.sparkSession).save(positions).hint("merge"), "doc")
        .sortWithinPartitions("place.slot", "place.offset")
        .select("row.*")
    )
