"""Enqueue refresh requests on the trigger stream in bulk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.times import timestamp_literal
from adtally.operators import mappings
from adtally.operators.attribution import PLACEMENT_DAY_KEY, counts_with_import_details
from adtally.operators.reconcile import is_owned
from adtally.operators.triggers import encode, pack_batches, filter_rejected, validate
from adtally.plans.refresh import REJECTED_REQUESTS
from adtally.schemas import (
    FACTS,
    FLIGHT,
    IMPORT_METADATA,
    MAPS,
    REPORT,
    REQUESTS,
    TRIGGER_BATCHES,
    TableSpec,
)
from adtally.session import run_concurrently
from adtally.sources.files import Location
from adtally.sources.ordered import in_file_order, number_rows
from adtally.sources.warehouse import Warehouse

OUTDATED_FLIGHTS = TableSpec(
    "outdated_flights",
    {
        "flight_id": "string",
        "last_imported_at": "timestamp_ntz",
        "last_updated_at": "timestamp_ntz",
    },
)


def _enqueue_triggers(triggers: DataFrame, stream_dir: str, sent_at: datetime) -> None:
    """Append one batch per accepted trigger. The batch id is ``seq``, offset if needed to follow existing batches."""
    spark = triggers.sparkSession
    messages = encode(triggers)
    if Location(spark, stream_dir).exists():
        max_batch_id = (
            spark.read.schema(TRIGGER_BATCHES.ddl)
            .parquet(stream_dir)
            .agg(F.max("batch_id"))
            .scalar()
        )
        (seq_offset,) = (
            messages.agg(F.min("seq").alias("first"))
            .select(max_batch_id + 1 - F.col("first"))
            .first()
        )
        messages = messages.withColumn("seq", F.col("seq") + max(seq_offset or 0, 0))
    in_file_order(
        pack_batches(messages, timestamp_literal(sent_at)), "batch_id"
    ).write.mode("append").parquet(stream_dir)


def queue_requests(
    warehouse: Warehouse, requests: DataFrame, stream_dir: str, sent_at: datetime
) -> DataFrame:
    """Append one batch per valid request to ``stream_dir``, in ``seq`` order.

    Invalid requests are returned with their reason, and published as ``rejected_requests``.
    """
    triggers = validate(requests)
    rejected_table = warehouse.table(REJECTED_REQUESTS)
    run_concurrently(
        warehouse.spark,
        lambda: _enqueue_triggers(triggers, stream_dir, sent_at),
        lambda: rejected_table.replace(filter_rejected(triggers)),
    )
    return rejected_table.read()


def find_outdated_flights(
    facts: DataFrame, metadata: DataFrame, maps: DataFrame, report: DataFrame
) -> DataFrame:
    """Return flights that were never refreshed, or whose latest import was loaded after their last refresh."""
    max_imported_at = F.max("imported_at").alias("imported_at")
    load_times = metadata.groupBy("import_record_id").agg(max_imported_at).dropna()
    placement_days = (
        counts_with_import_details(facts, load_times)
        .groupBy(*PLACEMENT_DAY_KEY)
        .agg(max_imported_at)
    )
    last_imported = (
        mappings.with_covering_flights(placement_days, maps)
        .groupBy("flight_id")
        .agg(F.max("imported_at").alias("last_imported_at"))
    )
    last_updated = (
        report.filter(is_owned())
        .groupBy("flight_id")
        .agg(F.max("updated_at").alias("last_updated_at"))
    )
    is_outdated = F.col("last_updated_at").isNull() | (
        F.col("last_updated_at") < F.col("last_imported_at")
    )
    return last_imported.join(last_updated, "flight_id", "left").filter(is_outdated)


def queue_backfill(
    warehouse: Warehouse, stream_dir: str, sent_at: datetime
) -> DataFrame:
    """Append a refresh request for each outdated flight to ``stream_dir``.

    The flights are returned, and published as ``outdated_flights``.
    """
    table = warehouse.table(OUTDATED_FLIGHTS)
    table.replace(
        find_outdated_flights(
            *map(warehouse.read, (FACTS, IMPORT_METADATA, MAPS, REPORT))
        )
    )
    requests = (
        number_rows(table.read(), "seq")
        .select("seq", F.lit(FLIGHT), "flight_id")
        .toDF(*REQUESTS.columns)
    )
    _enqueue_triggers(validate(requests), stream_dir, sent_at)
    return table.read()
