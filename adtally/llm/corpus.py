"""Corpus table readers and settings shared by the named queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import bpe, mixing, toxicity
from adtally.llm.lexicon import Lexicon
from adtally.llm.spread import with_exclusive_prefix_sum

TOKENIZER = "byte_bpe_50k"

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# A large site has many page templates, so even its menus appear on only a small fraction of its pages.
BOILERPLATE_RATIO = 0.02
BOILERPLATE_MIN_PAGES = 3

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Labels are split into this many folds, one of which is held out from training.
NUM_FOLDS = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` with its stored schema, so a missing column is an error rather than null."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def load_vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(f"{TOKENIZER}.json")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the labels in ``data_dir``, excluding the held-out fold."""
    labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.learn_lexicon(read(spark, data_dir, "documents"), labels)


def compute_mix_targets(sizes: DataFrame) -> DataFrame:
    """Compute the mixing target for each source in ``sizes``. Sources are ranked by code point, nulls last."""
    source_prefix = F.struct(F.isnull("source"), F.left("source", F.lit(2)))
    ranked = with_exclusive_prefix_sum(
        sizes.select("source").distinct(),
        "rank",
        F.lit(1),
        [],
        source_prefix,
        ["source"],
    )
    weight = F.get(
        F.lit(list(SOURCE_WEIGHTS)), (F.col("rank") % len(SOURCE_WEIGHTS)).cast("int")
    )
    return mixing.compute_source_targets(
        sizes, ranked.select("source", weight.alias("weight")), MIX_BUDGET, MAX_EPOCHS
    )
