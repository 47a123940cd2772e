"""Toxicity scoring with a weighted lexicon, and lexicon training from labelled documents.

Text is normalized and matched with Aho-Corasick, excluding exception phrases. Match density is the total
match weight per 100 words, smoothed by adding 100 to the word count so that one mild word does not flag
a short text as toxic. A density of 1 gives a score of 0.5. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.lexicon import ENGLISH, Lexicon, Matcher, fold
from adtally.sources.scratch import ScratchDir

LENGTH_NORM_WORDS = 100

# Limits the size of the lexicon serialized to every task.
MAX_ENTRIES = 1_000_000

# Prefix lengths used to generate candidate stems from each word.
STEM_LENGTHS = range(4, 9)

# Candidate thresholds: minimum support in toxic examples, and minimum toxic-to-clean frequency ratio.
MIN_TOXIC_EXAMPLES = 2
MIN_LIFT = 8

# Training hyperparameters: log-odds per unit of density, L1 regularization strength and gradient steps.
LOGIT_SCALE = 4.0
L1_PENALTY = 0.5
FIT_STEPS = 400


def score_toxicity(text: Column | str, lexicon: Lexicon = ENGLISH) -> Column:
    """Score a full text of any length from 0 to 1, where 0.5 or more is toxic. Null and empty texts score 0."""
    if len(lexicon.weights) + len(lexicon.exceptions) > MAX_ENTRIES:
        raise ValueError(f"a lexicon may have at most {MAX_ENTRIES} entries")

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        weights = list(lexicon.weights.values())
        for texts in batches:
            tokenized = (fold(text.as_py()) for text in texts)
            densities = [
                sum(weights[idx] for idx in matcher.find(words))
                / _length_norm(len(words))
                for words in tokenized
            ]
            yield pa.array(
                [density / (density + 1) for density in densities], pa.float64()
            )

    # Mark the UDF nondeterministic; otherwise a filter on the score is pushed down and evaluates it twice.
    return score.asNondeterministic()(F.make_valid_utf8(text))


def _length_norm(n_words: int | np.ndarray) -> float | np.ndarray:
    return (n_words + LENGTH_NORM_WORDS) / LENGTH_NORM_WORDS


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, text_col: str = "text"
) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, preserving all columns.

    Rows are scored independently, so null and empty texts, null ids and duplicate clean rows are all kept.
    Empty input returns no rows.
    """
    return docs.filter(score_toxicity(text_col, lexicon) < 0.5)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, scratch: ScratchDir
) -> DataFrame:
    """Return a deterministic sample of labelled documents as normalized ``text`` and a ``toxic`` label."""

    @F.arrow_udf("string")
    def normalize(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(fold(text.as_py())) for text in texts], pa.string())

    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    sampled_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = scratch.save(
        texts.select(
            normalize(F.make_valid_utf8("text")).alias("text"), "toxic"
        ).distinct()
    )
    return deduplicated.filter(F.col("text") != "")


def _select_candidate_terms(
    examples: DataFrame, max_candidates: int, scratch: ScratchDir
) -> tuple[list[str], list[str]]:
    """Return the words and stems associated with toxic examples, and the benign words those stems would match."""
    toxic = F.col("toxic")
    word_counts = (
        examples.select(
            F.xxhash64("text").alias("example"),
            "toxic",
            F.split("text", " ").alias("words"),
        )
        .select("example", "toxic", F.explode_outer("words").alias("word"))
        .groupBy("word", F.when(toxic, F.col("example")).alias("toxic_example"))
        .agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
    )
    word_counts = scratch.save(word_counts)
    sum_exprs = (F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    totals = word_counts.agg(*sum_exprs).first()
    if not totals.toxic or not totals.clean:
        return [], []
    lift = (toxic / totals.toxic) / ((F.col("clean") + 0.5) / totals.clean)

    stems = (
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in STEM_LENGTHS
    )
    entries = word_counts.withColumn(
        "entry", F.explode(F.array("word", *stems))
    ).filter(F.isnotnull("entry"))
    support = (
        entries.filter(toxic > 0)
        .groupBy("entry")
        .agg(F.count_distinct("toxic_example").alias("examples"))
    )
    candidates = scratch.save(
        entries.groupBy("entry")
        .agg(*sum_exprs)
        .filter((toxic >= MIN_TOXIC_EXAMPLES) & (lift >= MIN_LIFT))
        .join(support.filter(F.col("examples") >= MIN_TOXIC_EXAMPLES), "entry")
        .orderBy(F.desc(F.col("examples") * F.log(lift)), "entry")
        .limit(max_candidates)
        .select("entry")
    )
    benign_words = (
        entries.join(F.broadcast(candidates), "entry")
        .groupBy("entry", "word")
        .agg(*sum_exprs)
        .filter((F.col("clean") >= 2) & (lift < MIN_LIFT / 2))
        .orderBy(F.desc("clean"), "word")
        .limit(max_candidates)
    )
    return sorted(row.entry for row in candidates.collect()), sorted(
        {row.word for row in benign_words.collect()}
    )


def _count_matches(examples: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Collect each example's ``n_words``, matching lexicon ``entries`` and match ``counts``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        int_list_type = pa.list_(pa.int32())
        for batch in batches:
            matches = [
                np.unique(np.int32(matcher.find([text.as_py()])), return_counts=True)
                for text in batch["text"]
            ]
            entries, counts = (
                pa.array([pair[idx] for pair in matches], int_list_type)
                for idx in (0, 1)
            )
            yield batch.drop_columns("text").append_column(
                "entries", entries
            ).append_column("counts", counts)

    n_words = F.size(F.split("text", " ")).alias("n_words")
    match_counts = examples.select(
        F.xxhash64("text").alias("example"), "toxic", n_words, "text"
    ).mapInArrow(
        count_batches,
        "example bigint, toxic boolean, n_words int, entries array<int>, counts array<int>",
    )
    return match_counts.toArrow().sort_by(
        [("example", "ascending"), ("toxic", "ascending")]
    )


def _fit_weights(matches: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit sparse, non-negative weights with the decision boundary at a density of 1.

    Runs logistic regression on the density, using projected AdaGrad with L1 regularization towards ``prior``.
    Regularization prevents a word from gaining weight merely because it co-occurs with a toxic term.
    """
    toxic = matches["toxic"].to_numpy()
    n_words = matches["n_words"].to_numpy()
    row_indices = pc.list_parent_indices(matches["entries"]).to_numpy()
    entry_indices = pc.list_flatten(matches["entries"]).to_numpy()
    term_freqs = pc.list_flatten(matches["counts"]).to_numpy() / _length_norm(
        n_words[row_indices]
    )
    weights = prior.copy()
    sum_sq_gradients = np.full(len(prior), 100.0)
    for _ in range(FIT_STEPS):
        density = np.bincount(
            row_indices, term_freqs * weights[entry_indices], len(toxic)
        )
        errors = 1 / (1 + np.exp(LOGIT_SCALE * (1 - density))) - toxic
        gradients = LOGIT_SCALE * np.bincount(
            entry_indices, term_freqs * errors[row_indices], len(prior)
        )
        sum_sq_gradients += gradients**2
        step_sizes = 0.3 / np.sqrt(sum_sq_gradients)
        delta = weights - step_sizes * gradients - prior
        weights = np.maximum(
            prior
            + np.sign(delta) * np.maximum(np.abs(delta) - step_sizes * L1_PENALTY, 0),
            0,
        )
    return weights


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH,
    max_examples: int = 20_000,
    max_candidates: int = 5_000,
) -> Lexicon:
    """Extend and reweight ``base_lexicon`` using ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_examples`` labelled documents by id hash. Spark selects the ``max_candidates``
    words and stems most associated with toxic documents, and only their match counts are collected to the
    driver for fitting. Benign words that a learned stem would match become exceptions.

    Labels with a null id or value are skipped, conflicting labels resolve to toxic, and texts are
    deduplicated. Returns ``base_lexicon`` unchanged unless there are both toxic and clean examples.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        examples = _sample_examples(docs, labels, max_examples, scratch)
        candidates, benign_words = _select_candidate_terms(
            examples, max_candidates, scratch
        )
        if not candidates:
            return base_lexicon
        extended = Lexicon(
            dict.fromkeys(candidates, 0.0) | dict(base_lexicon.weights),
            [*base_lexicon.exceptions, *benign_words],
        )
        weights = _fit_weights(
            _count_matches(examples, extended),
            np.array(list(extended.weights.values()), float),
        )
    return Lexicon(
        {
            entry: float(weight)
            for entry, weight in zip(extended.weights, weights)
            if weight
        },
        extended.exceptions,
    )
