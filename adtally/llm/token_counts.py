"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Inserts, deletes and updates all become signed delta rows, which sum to the totals. A commit reads
only its own batch and the latest totals, so its cost is independent of the corpus size.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.sources.files import Location

GROUP_COLUMNS = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_tokens"]
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


def count_document_tokens(
    docs: DataFrame, tokenizers: Mapping[str, Column], id_col: str = "doc_id"
) -> DataFrame:
    """Return the id, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each row and tokenizer version.

    ``tokenizers`` maps each version name to an expression that counts a row's tokens.
    """
    counts = (
        F.struct(
            F.lit(version).alias("tokenizer"), n_tokens.cast("bigint").alias("n_tokens")
        )
        for version, n_tokens in tokenizers.items()
    )
    return docs.select(id_col, "source", "lang", F.inline(F.array(*counts)))


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    n_tokens = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0))
    group_cols = (F.col(name).cast("string") for name in GROUP_COLUMNS)
    return counts.select(
        *group_cols,
        F.lit(sign).cast("bigint").alias("n_docs"),
        (sign * n_tokens).alias("n_tokens"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents. ``counts`` must match the values previously added."""
    return _signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones. A document's source, language or tokenizer may also change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Running totals in a folder that has one writer at a time.

    Each commit is a folder of new totals whose name holds the batch id. One rename therefore both
    changes the totals and records the batch, and a job that stops half way leaves neither.

    A null source or language is a group of its own, and a null count is a document without tokens.
    Every row of a batch counts, repeated ones too; other columns are ignored. An empty batch is
    recorded and changes nothing. A group that comes to nothing disappears.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)

    def _commits(self) -> list[str]:
        return sorted(
            name for name in self._root.names() if re.fullmatch(r"\d{10}-.+", name)
        )

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return [name.partition("-")[2] for name in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per ``source``, ``lang`` and ``tokenizer`` as of the latest commit."""
        if commits := self._commits():
            return self._read(self._root / commits[-1])
        return self._spark.createDataFrame([], TOTALS_SCHEMA)

    def commit(self, deltas: DataFrame, batch_id: int | str) -> bool:
        """Apply a batch of deltas idempotently, skipping committed batch ids, and return whether it was applied.

        The signature matches a ``foreachBatch`` callback. A batch that subtracts more than a group's
        total raises ``ValueError`` and is not committed.
        """
        if not re.fullmatch(r"[\w.-]+", str(batch_id), re.ASCII):
            raise ValueError(
                "a batch id is made of letters, digits, dots, dashes and underscores"
            )
        committed_ids = self.batch_ids()
        if str(batch_id) in committed_ids:
            return False
        n_docs, n_tokens = map(F.col, MEASURES)
        staging_dir = self._root / f"_staged-{uuid4().hex}"
        (
            self.totals()
            .unionByName(deltas.select(*GROUP_COLUMNS, *MEASURES))
            .groupBy(*GROUP_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in MEASURES))
            .filter((n_docs != 0) | (n_tokens != 0))
            .write.parquet(staging_dir.path)
        )
        if (
            invalid_row := self._read(staging_dir)
            .filter((n_docs <= 0) | (n_tokens < 0))
            .first()
        ):
            raise ValueError(
                f"batch {batch_id} removes counts that were never added: {invalid_row.asDict()}"
            )
        return staging_dir.publish_as(
            self._root / f"{len(committed_ids):010d}-{batch_id}"
        )

    def _read(self, directory: Location) -> DataFrame:
        return self._spark.read.schema(TOTALS_SCHEMA).parquet(directory.path)
