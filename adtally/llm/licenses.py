"""License scanning by diagonal voting, using only native Spark expressions.

Every rolling word k-gram of a document is hashed and joined to its positions in the templates. Each hit
votes for a diagonal (document position minus template position), the offset at which the template
would start. Word insertions and deletions shift the diagonal slightly, so nearby diagonals are merged.
Each merged span with enough votes is then verified against its template by word-level edit distance.

The templates are broadcast, so only votes and texts with a candidate span are shuffled.
"""

from __future__ import annotations

import re
import string
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.license_templates import KEY_PHRASES, NOTICES, Template
from adtally.llm.text import null_to_empty
from adtally.operators.joins import split_by_bloom_filter
from adtally.sources.scratch import ScratchDir

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = rf"[{string.ascii_letters}{string.digits}\x80-{chr(sys.maxunicode)}]+"

# Limits the size of the template broadcast; all common licenses combined fit within it.
MAX_TEMPLATE_WORDS = 1_000_000

# Maximum gap, in words, between consecutive diagonals that can be merged.
MAX_DRIFT = 8

# To compute edit distance, each distinct template word is encoded as one character, starting at this code point.
FIRST_SYMBOL = 0x10000


def split_words(text: Column | str) -> Column:
    """Split text into words, preserving case."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _case_insensitive_words() -> Column:
    """Split ``text`` into lowercase words for voting. Full lowercasing is faster; verification is stricter."""
    return split_words(F.lower("text")).alias("caseless")


def _kgram_hash(width: int) -> Column:
    """Hash ``width`` consecutive ``caseless`` words starting at position ``at``."""
    return F.xxhash64(
        *(F.get("caseless", F.col("at") + offset) for offset in range(width)),
        F.lit(width),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], kgram_size: int
) -> DataFrame:
    """Build a DataFrame of each template's ``words``, k-gram ``width`` and maximum allowed ``edits``."""
    rows = (
        F.struct(*map(F.lit, (index, label, text, float(min_similarity))))
        for index, (label, text, min_similarity) in enumerate(templates)
    )
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.array(*rows)))
        .toDF("template", "label", "text", "least")
    )
    length = F.size("words")
    return templates_df.select(
        "*", split_words("text").alias("words"), _case_insensitive_words()
    ).withColumns(
        {
            "length": length,
            "width": F.least(length, F.lit(kgram_size)),
            "edits": F.floor((1 - F.col("least")) * length + 1e-9).cast("int"),
        }
    )


def _count_diagonal_votes(
    texts: DataFrame, templates_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count ``votes`` per document, template and ``diagonal``, with the first and last matched template positions."""
    template_hash = F.coalesce(
        *(F.when(F.col("width") == width, _kgram_hash(width)) for width in widths)
    )
    template_kgrams = templates_df.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    ).select(template_hash.alias("gram"), "template", F.col("at").alias("position"))
    doc_kgrams = (
        texts.select("id", _case_insensitive_words())
        .select("id", "caseless", F.posexplode_outer("caseless").alias("at", "word"))
        .select("id", "at", F.explode(F.array(*map(_kgram_hash, widths))).alias("gram"))
    )
    return (
        doc_kgrams.join(F.broadcast(template_kgrams), "gram")
        .groupBy("id", "template", (F.col("at") - F.col("position")).alias("diagonal"))
        .agg(
            F.count("*").alias("votes"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
    )


def _find_candidate_spans(diagonals: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals and return each document's ``spans`` that meet the vote threshold."""
    window = Window.partitionBy("id", "template").orderBy("diagonal")
    starts_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.least(
        "edits", F.lit(MAX_DRIFT)
    )
    # A single edit invalidates at most k k-grams.
    min_votes = F.col("length") - F.col("width") + 1 - F.col("edits") * F.col("width")
    return (
        diagonals.join(
            F.broadcast(
                templates_df.select(
                    "template", "length", "edits", min_votes.alias("needed")
                )
            ),
            "template",
        )
        .withColumn("band", F.count_if(starts_new_band).over(window))
        .groupBy("id", "template", "band", "length", "needed")
        .agg(
            F.sum("votes").alias("votes"),
            F.greatest(
                F.min(F.struct("first", "diagonal"))["diagonal"], F.lit(0)
            ).alias("start"),
            (F.max(F.struct("last", "diagonal"))["diagonal"] + F.col("length")).alias(
                "end"
            ),
        )
        .filter((F.col("votes") >= F.col("needed")) & (F.col("start") < F.col("end")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("template", "start", "end")).alias("spans"))
    )


def _edit_distance(
    span_words: Column, template_words: Column, max_words: int
) -> Column:
    """Compute the word-level edit distance between a span and a template of at most ``max_words`` words."""
    symbols = F.split(
        F.lit(" ".join(chr(FIRST_SYMBOL + i) for i in range(max_words + 1))), " "
    )

    def encode_word(word: Column) -> Column:
        return F.get(
            symbols, F.array_position(template_words, _ascii_lower(word)).cast("int")
        )

    return F.levenshtein(
        *(
            F.array_join(F.transform(words, encode_word), "")
            for words in (span_words, template_words)
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KEY_PHRASES + NOTICES,
    kgram_size: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each document for license templates, producing one row per match.

    Returns the id, the ``template`` index and ``label``, the span's ``start`` (0-based) and ``length``
    in words, and the ``similarity``: one minus the word edits per template word. Punctuation and ASCII
    case are ignored. A match requires ``kgram_size`` consecutive matching words, or the entire template
    if it is shorter.

    Null and empty texts have no matches. Texts that share an id (including null) are scanned separately,
    and duplicate rows report each match once. Other columns are ignored, and empty input returns no rows.
    """
    lengths = [len(re.findall(WORD_PATTERN, template.text)) for template in templates]
    if (
        kgram_size < 1
        or not lengths
        or 0 in lengths
        or sum(lengths) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"k-grams and templates need words, and the templates at most {MAX_TEMPLATE_WORDS} in all"
        )
    templates_df = _build_template_table(docs.sparkSession, templates, kgram_size)
    doc_key = F.struct(F.col(id_col).alias("given"), F.xxhash64(text_col).alias("text"))
    texts = docs.select(doc_key.alias("id"), F.col(text_col).alias("text"))
    diagonals = _count_diagonal_votes(
        texts, templates_df, sorted({min(length, kgram_size) for length in lengths})
    )
    candidate_spans = ScratchDir(docs.sparkSession).save(
        _find_candidate_spans(diagonals, templates_df)
    )

    candidate_texts, _ = split_by_bloom_filter(texts, candidate_spans.select("id"))
    normalized_templates = templates_df.select(
        "template", "label", "edits", F.transform("words", _ascii_lower).alias("wanted")
    )
    return (
        candidate_texts.join(candidate_spans, "id")
        .select("id", "spans", split_words("text").alias("words"))
        .select("id", "words", F.inline("spans"))
        .select(
            "id",
            "template",
            "start",
            F.expr("slice(words, start + 1, end - start)").alias("found"),
        )
        .join(F.broadcast(normalized_templates), "template")
        .withColumn(
            "distance", _edit_distance(F.col("found"), F.col("wanted"), max(lengths))
        )
        .filter(F.col("distance") <= F.col("edits"))
        .select(
            F.col("id.given").alias(id_col),
            "template",
            "label",
            F.col("start").cast("bigint"),
            F.size("found").alias("length"),
            (1 - F.col("distance") / F.size("wanted")).alias("similarity"),
        )
        .distinct()
    )
