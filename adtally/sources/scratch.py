"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adtally.session import fits_broadcast
from adtally.sources.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


class ScratchDir(Location):
    """A uniquely named scratch directory under the shared checkpoint directory.

    When used as a context manager, the directory is deleted on exit. Otherwise it is retained so
    that DataFrames returned to the caller remain readable.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark).rstrip('/')}/adtally-{uuid4().hex}"
        )

    def new_path(self) -> str:
        """Return a new unique path inside this directory."""
        return f"{self.path}/{uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and read it back, truncating lineage and giving accurate size statistics."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def sized(self, df: DataFrame) -> DataFrame:
        """Materialize an aggregate that appears too large to broadcast, as Spark estimates it at its input size."""
        return df if fits_broadcast(df) else self.save(df)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._path, True)
