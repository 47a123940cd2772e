"""Ingestion of raw JSON events into the typed batches that the streaming jobs consume."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators import triggers
from adtally.operators.events import BAD_EVENT, RECORD_KEY, parse_event_batches
from adtally.schemas import TRIGGER_BATCHES, TRIGGER_EVENTS
from adtally.session import run_concurrently
from adtally.sources.folder import read_table
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Epoch
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import Progress, for_each_epoch, append_micro_batch

QUARANTINED_EVENTS = replace(TRIGGER_EVENTS, name="quarantined_events")


def read_event_files(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream a directory with one JSON event per file as ``trigger_events`` rows.

    If a file name contains exactly one number, as in ``event-12.json``, that is the batch id. Otherwise
    the id is derived from the file's modification time, which is always used as ``received_at``.
    """
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
    file_name = F.col("_metadata.file_name")
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    parsed_id = F.regexp_extract(file_name, r"\A\D*(\d{1,18})\D*\z", 1).try_cast(
        "bigint"
    )
    fallback_id = F.shiftleft(modified_ms, 20) + F.pmod(
        F.xxhash64(file_name), F.lit(2**20)
    )
    return reader.text(input_dir, wholetext=True).select(
        F.coalesce(parsed_id, fallback_id).alias("batch_id"),
        F.timestamp_add(
            "millisecond", modified_ms, F.expr("TIMESTAMP_NTZ '1970-01-01'")
        ).alias("received_at"),
        F.col("value").alias("body"),
    )


def start_landing(
    events: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    record_key: str = RECORD_KEY,
) -> StreamingQuery:
    """Write each event exactly once, to the warehouse's ``trigger_batches.parquet`` or to ``quarantined_events``."""
    landing_dir = warehouse.root / f"{TRIGGER_BATCHES.name}.parquet"

    def process_batch(batch_df: DataFrame, epoch: Epoch, scratch: ScratchDir) -> None:
        batches = scratch.save(parse_event_batches(batch_df, record_key))
        run_concurrently(
            warehouse.spark,
            lambda: append_micro_batch(
                triggers.filter_accepted(batches).select(TRIGGER_BATCHES.columns),
                landing_dir,
                epoch,
            ),
            lambda: warehouse.log(QUARANTINED_EVENTS).append(
                triggers.filter_rejected(batches), epoch
            ),
        )

    return for_each_epoch(events, progress, process_batch)


def landed_records(warehouse: Warehouse) -> DataFrame:
    """Return each ingested record with its decoded trigger, plus one ``error`` row per quarantined event."""
    records = triggers.decode(
        read_table(warehouse.spark, warehouse.root.path, TRIGGER_BATCHES)
    )
    quarantined = (
        warehouse.log(QUARANTINED_EVENTS)
        .read()
        .select("batch_id", F.lit(BAD_EVENT).alias("error"))
    )
    return records.drop("seq", "received_at").unionByName(
        quarantined, allowMissingColumns=True
    )
