"""Named queries that run a streaming job to completion on a directory's tables and return the result.

The input directory is never modified. Output and checkpoints go to new directories under
``spark.checkpoint.dir``; to reuse them across runs, start the jobs directly.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import DEFAULT_AS_OF
from adtally.operators import triggers
from adtally.plans.inputs import read_inputs
from adtally.schemas import (
    FACTS,
    ID,
    ID_TYPE,
    IMPORT_LOG,
    LATE_FACTS,
    TRIGGER_BATCHES,
    TRIGGER_EVENTS,
    TableSpec,
)
from adtally.sources.folder import ParquetFolder, read_table
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse
from adtally.streaming import delivery, events, monitors, refresh
from adtally.streaming.refresh import OnError
from adtally.streaming.runner import Progress, archive


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *specs: TableSpec,
) -> Warehouse:
    """Run a streaming job on the given tables until all available data is processed."""
    warehouse = Warehouse.open(spark, data_dir)
    streams = map(ParquetFolder(spark, data_dir).stream, specs)
    start(
        *streams, warehouse, Progress(ScratchDir(spark).new_path())
    ).awaitTermination()
    return warehouse


def _archive_and_read(stream: DataFrame) -> DataFrame:
    scratch = ScratchDir(stream.sparkSession)
    archive_dir = scratch.new_path()
    archive(stream, Progress(scratch.new_path()), archive_dir).awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(archive_dir)


def _run_refresh_stream(
    spark: SparkSession, data_dir: str, on_error: OnError, as_of: datetime
) -> DataFrame:
    stream_dir = ParquetFolder(spark, data_dir).path_of(TRIGGER_BATCHES)
    scratch = ScratchDir(spark)
    output_dir = scratch.new_path()
    checkpoint_dir = scratch.new_path()
    return refresh.refresh_from_folder(
        spark, stream_dir, data_dir, output_dir, checkpoint_dir, on_error, as_of
    )


def stream_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the report refreshed from the trigger stream, stopping each batch at its first failed record."""
    return _run_refresh_stream(spark, data_dir, OnError.STOP, as_of)


def stream_refresh_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the report refreshed from the trigger stream, skipping only the failed records."""
    return _run_refresh_stream(spark, data_dir, OnError.QUARANTINE, as_of)


def stream_change_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the tombstones and inserts produced by each applied record, for downstream replicas."""
    start = partial(refresh.start_refresh, as_of=as_of, publish=True)
    return refresh.change_feed(
        _run_to_completion(spark, data_dir, start, TRIGGER_BATCHES)
    )


def ingest_trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON events and return their records along with any quarantined events."""
    return events.landed_records(
        _run_to_completion(spark, data_dir, events.start_landing, TRIGGER_EVENTS)
    )


def trigger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return the raw stream records, each with its batch and position."""
    return _archive_and_read(
        triggers.explode_batches(ParquetFolder(spark, data_dir).stream(TRIGGER_BATCHES))
    )


def decode_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and id of each stream record, or its decoding error."""
    decoded = triggers.decode(ParquetFolder(spark, data_dir).stream(TRIGGER_BATCHES))
    return _archive_and_read(decoded.select("batch_id", "pos", ID_TYPE, ID, "error"))


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each batch succeeded or failed, with the consumer's status message."""
    batches = read_table(spark, data_dir, TRIGGER_BATCHES)
    return triggers.batch_statuses(
        batches,
        refresh.validate_records(
            batches, read_inputs(spark, data_dir), ScratchDir(spark)
        ),
    )


def reject_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream records that the consumer rejects, with the reason."""
    return refresh.rejected_records(
        _run_to_completion(spark, data_dir, refresh.start_screening, TRIGGER_BATCHES)
    )


def skipped_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request table to retry the refreshes that were skipped after a failed record."""
    return refresh.build_retry_requests(
        _run_to_completion(spark, data_dir, refresh.start_screening, TRIGGER_BATCHES)
    )


def stream_expected_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report incrementally from a fact stream."""
    return (
        _run_to_completion(spark, data_dir, delivery.start_running_report, FACTS)
        .read(delivery.RUNNING_REPORT)
        .drop("li_code")
    )


def stream_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the placement days affected by a stream of fact corrections."""
    return _run_to_completion(
        spark, data_dir, delivery.start_corrections, LATE_FACTS
    ).read(delivery.CORRECTED_TOTALS)


def stream_trigger_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct ids and late deliveries by hour and trigger type."""
    return monitors.hourly_rates(
        _run_to_completion(spark, data_dir, monitors.start_rates, TRIGGER_BATCHES)
    )


def stream_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which the consumer received three or more invalid records."""
    return _run_to_completion(
        spark, data_dir, monitors.start_alarms, TRIGGER_BATCHES
    ).read(monitors.ALARMS)


def stream_trigger_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of triggers for the same id that could be debounced into one refresh."""
    return _run_to_completion(
        spark, data_dir, monitors.start_bursts, TRIGGER_BATCHES
    ).read(monitors.BURSTS)


def stream_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the stream delivered more than once."""
    return _run_to_completion(
        spark, data_dir, monitors.start_redeliveries, TRIGGER_BATCHES
    ).read(monitors.REDELIVERIES)


def stream_import_trigger_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag between each import's completion and its first trigger, if any."""
    warehouse = _run_to_completion(
        spark, data_dir, monitors.start_announcements, IMPORT_LOG, TRIGGER_BATCHES
    )
    return monitors.announcement_lags(warehouse)
