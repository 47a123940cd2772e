"""Helpers for running streams with exactly-once micro-batch semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.sources.files import Location
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Epoch, Table

type Merge = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a stream.

    With an ``interval`` such as ``"1 minute"``, the stream runs until it is stopped. Without one, it
    processes all available data and then terminates.
    """

    folder: str
    interval: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.option("checkpointLocation", self.folder)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def for_each_epoch(
    stream: DataFrame,
    config: Progress,
    handler: Callable[[DataFrame, Epoch, ScratchDir], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch, its epoch and a scratch directory scoped to the call.

    Spark may replay the last micro-batch after a restart. Passing the epoch to table and log writes
    makes them idempotent.
    """
    metadata_file = Location(stream.sparkSession, config.folder) / "metadata"

    def process_micro_batch(micro_batch: DataFrame, epoch_number: int) -> None:
        epoch = Epoch(json.loads(metadata_file.read_text())["id"], epoch_number)
        with ScratchDir(stream.sparkSession) as scratch:
            handler(micro_batch, epoch, scratch)

    return (
        config.writer(stream)
        .outputMode(output_mode)
        .foreachBatch(process_micro_batch)
        .start()
    )


def start_table_merge(
    stream: DataFrame,
    config: Progress,
    table: Table,
    merge: Merge,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    output_mode: str = "append",
) -> StreamingQuery:
    """Aggregate each micro-batch and ``merge`` it into the affected partitions of ``table``."""

    def merge_micro_batch(
        micro_batch: DataFrame, epoch: Epoch, scratch: ScratchDir
    ) -> None:
        updates = scratch.save(aggregate(micro_batch))
        table.update(
            lambda existing: merge(existing, updates), near=updates, epoch=epoch
        )

    return for_each_epoch(stream, config, merge_micro_batch, output_mode)


def archive(stream: DataFrame, config: Progress, output_dir: str) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return config.writer(stream).format("parquet").start(output_dir)


def append_micro_batch(
    micro_batch: DataFrame, output_dir: Location, epoch: Epoch
) -> None:
    """Idempotently append a micro-batch to a flat Parquet directory consumed by other streams.

    Files are staged in a hidden directory named after the epoch, so a replay only moves the remaining files.
    """
    staging_dir = output_dir / f"_{epoch.stream}-{epoch.number:012d}"
    if not staging_dir.exists():
        temp_dir = output_dir / f"_{uuid4().hex}"
        micro_batch.write.parquet(temp_dir.path)
        temp_dir.publish_as(staging_dir)
    for name in staging_dir.names():
        if name.endswith(".parquet"):
            (staging_dir / name).publish_as(output_dir / name)
