"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output and the corpus directory.
Null and empty texts pass the toxicity filter, count as duplicates of each other and contribute nothing
to the mix. Repeated rows also count as duplicates. Columns other than ``doc_id``, ``text`` and ``source``
are only passed through.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import bpe, corpus, exact_dedup, mixing, simhash, toxicity
from adtally.llm.text import null_to_empty, word_count
from adtally.session import build_session
from adtally.sources.scratch import ScratchDir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, corpus.train_toxicity_lexicon(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint distance, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs,
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_HAMMING_DISTANCE,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and return them in mix order. Each may appear zero or more times."""
    sizes = ScratchDir(spark).save(
        mixing.compute_document_sizes(docs, word_count("text"))
    )
    return mixing.select_mixed_documents(
        docs, sizes, mixing.mix(sizes, corpus.compute_mix_targets(sizes))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ``ids``, their count and digest, and whether they round-trip to the original text."""
    digest = F.sha2(null_to_empty("text"), 256)
    texts = docs.select("doc_id", "source", digest.alias("text_sha256"), "text")
    return bpe.encode(texts, corpus.load_vocabulary(), decoded_col="text").select(
        "doc_id",
        "source",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        bpe.ids_digest("ids").alias("ids_sha256"),
        digest.alias("decoded_sha256"),
        (digest == F.col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    scratch = ScratchDir(spark)
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
