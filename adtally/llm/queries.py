"""Named queries that each apply one operator to a full table in a data directory and return a compact summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import (
    boilerplate,
    bpe,
    chat,
    corpus,
    exact_dedup,
    licenses,
    mixing,
    neighbours,
    simhash,
    web,
)
from adtally.llm.license_templates import KEY_PHRASES, NOTICES
from adtally.llm.text import word_count
from adtally.llm.toxicity import score_toxicity
from adtally.operators.joins import split_by_bloom_filter
from adtally.sources.scratch import ScratchDir

# Sample one in this many vectors as a search query.
QUERY_SAMPLE_INTERVAL = 50


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document, with its source's size and target."""
    docs = corpus.read(spark, data_dir, "documents")
    sizes = ScratchDir(spark).save(
        docs.select(
            F.col("doc_id").alias("doc"), "source", word_count("text").alias("size")
        )
    )
    targets = corpus.compute_mix_targets(sizes)
    sampled_counts = mixing.count_sampled_tokens(
        sizes, targets, mixing.mix(sizes, targets)
    )
    return sampled_counts.select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Parse formatted conversations and return the size and digest of their messages and loss text.

    A digest requires the full conversation, so multi-segment conversations are reassembled; the rest skip that step.
    """
    loss_text = chat.extract_loss_text(F.col("transcript"), F.col("loss_spans"))
    segments_df = transcripts.select(
        "conv_id", "segment", "transcript", loss_text.alias("loss")
    )
    multi_segment, single_segment = split_by_bloom_filter(
        segments_df, transcripts.filter(F.col("segment") == 1).select("conv_id")
    )
    segments = F.sort_array(F.collect_list(F.struct("segment", "transcript", "loss")))
    reassembled = multi_segment.groupBy("conv_id").agg(
        *(F.array_join(segments[name], "") for name in ("transcript", "loss"))
    )
    messages = chat.parse_messages(F.col("transcript"))
    lines = F.transform(
        messages,
        lambda message: F.concat(
            message["role"], F.lit("\n"), message["text"], F.lit("\n")
        ),
    )
    return (
        single_segment.drop("segment")
        .union(reassembled)
        .withColumn("lines", lines)
        .select(
            "conv_id",
            F.size("lines").cast("bigint").alias("n_turns"),
            F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
            F.length("loss").cast("bigint").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("transcript").cast("bigint").alias("formatted_chars"),
        )
    )


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, key phrase positions and highest similarity score."""
    docs = corpus.read(spark, data_dir, "documents")
    is_key_phrase = F.col("template") < len(KEY_PHRASES)

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    match_summary = (
        licenses.scan_licenses(docs, KEY_PHRASES + NOTICES)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_key_phrase).alias("n_base"),
            F.min(F.when(is_key_phrase, F.col("start"))).alias("first_word"),
            F.max(F.when(is_key_phrase, F.col("start"))).alias("last_word"),
            concat_distinct(F.when(is_key_phrase, F.col("label"))).alias("base_labels"),
            concat_distinct(F.col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    word_counts = docs.select(
        "doc_id", F.size(licenses.split_words("text")).cast("bigint").alias("n_words")
    )
    return word_counts.join(match_summary, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on the labels, and flag held-out documents."""
    score = score_toxicity("text", corpus.train_toxicity_lexicon(spark, data_dir))
    docs = corpus.read(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", corpus.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's visible text, removing lines that appear on too many pages of the same host."""
    pages = corpus.read(spark, data_dir, "pages")
    texts = pages.select(
        "page_id",
        web.extract_host("url").alias("host"),
        web.extract_visible_text("html").alias("text"),
    )
    extracted = ScratchDir(spark).save(texts)
    return boilerplate.drop_boilerplate(
        extracted, corpus.BOILERPLATE_RATIO, corpus.BOILERPLATE_MIN_PAGES
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, comparing text with whitespace collapsed."""
    duplicates = exact_dedup.find_exact_duplicates(
        corpus.read(spark, data_dir, "documents")
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(
        corpus.read(spark, data_dir, "documents"),
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    texts = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(texts, corpus.load_vocabulary(), decoded_col="decoded").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        bpe.ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
