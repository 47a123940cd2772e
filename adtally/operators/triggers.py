"""Validate, encode and decode refresh triggers, which arrive as a request table or as batches of encoded records.

In both cases a trigger has a sequence number (``seq``), a type, an id, and an ``error`` that is null
unless the trigger has been rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import (
    request_error,
    requested_flight_id,
    requested_import_id,
)
from adtally.functions.messages import decode_messages, encode_message
from adtally.operators.joins import join_lookup
from adtally.schemas import ID, ID_TYPE

KEY_COLLISION = "key_collision"
SKIPPED = "skipped"

# Consumer status messages. Both report the total number of records in the batch.
SUCCESS_STATUS = "Successfully processed %d records."
FAILURE_STATUS = "Failed to process %d records"


def validate(requests: DataFrame) -> DataFrame:
    """Validate requests and return them as triggers with an ``error`` column."""
    return requests.withColumn("error", request_error(F.col(ID_TYPE), F.col(ID)))


def filter_accepted(triggers: DataFrame) -> DataFrame:
    return triggers.filter(F.col("error").isNull())


def filter_rejected(triggers: DataFrame) -> DataFrame:
    """Return the triggers that have an error, with ``error`` renamed to ``reason``."""
    return triggers.filter(F.col("error").isNotNull()).withColumnRenamed(
        "error", "reason"
    )


def filter_by_id_type(requests: DataFrame, *id_types: str) -> DataFrame:
    return requests.filter(F.col(ID_TYPE).isin(*id_types))


def distinct_ids(triggers: DataFrame) -> DataFrame:
    """Return the distinct (type, id) pairs of the accepted triggers."""
    return filter_accepted(triggers).select(ID_TYPE, ID).distinct()


def route(triggers: DataFrame) -> DataFrame:
    """Return accepted triggers with their target flight or import and whether they may tombstone rows."""
    return (
        filter_accepted(triggers)
        .drop("error")
        .withColumns(
            {
                "flight_id": requested_flight_id(),
                "import_record_id": requested_import_id(),
            }
        )
        .withColumn("perform_deletions", F.col("flight_id").isNotNull())
    )


def explode_batches(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per record, with its position in the batch as ``pos``."""
    records = batches.select(
        "batch_id", "received_at", F.posexplode("records").alias("pos", "record")
    )
    return records.select("batch_id", "pos", "received_at", "record.*")


def stream_position() -> Column:
    """Return a numeric sort key that orders records by batch, then by position."""
    return (F.col("batch_id").cast("decimal(19,0)") * 2**31 + F.col("pos")).cast(
        "decimal(30,0)"
    )


def decode(batches: DataFrame) -> DataFrame:
    """Decode batches into triggers. Invalid records get an ``error`` instead of a type and an id."""
    # Decoding costs far more than shuffling, so repartition first to spread large batches across tasks.
    records = explode_batches(batches).repartition("batch_id", "pos")
    return decode_messages(records.select(stream_position().alias("seq"), "*"))


def encode(triggers: DataFrame) -> DataFrame:
    """Encode each accepted trigger as a message, using its id as the partition key."""
    return filter_accepted(triggers).select(
        "seq", F.col(ID).alias("partition_key"), encode_message().alias("data")
    )


def pack_batches(messages: DataFrame, sent_at: Column) -> DataFrame:
    """Wrap each message in a single-record batch, so that one failure does not affect other messages.

    Works on any stream with a unique ``seq``, a ``partition_key`` and ``data``.
    """
    sequence_number = F.col("seq").cast("string").alias("sequence_number")
    records = F.array(
        F.struct(sequence_number, "partition_key", sent_at.alias("arrived_at"), "data")
    )
    return messages.select(
        F.col("seq").alias("batch_id"),
        sent_at.alias("received_at"),
        records.alias("records"),
    )


def skip_after_first_error(records: DataFrame) -> DataFrame:
    """Mark valid records as skipped if they follow a failed record in the same batch."""
    first_failures = (
        filter_rejected(records)
        .groupBy("batch_id")
        .agg(F.min("pos").alias("first_failure"))
    )
    error = F.coalesce("error", F.when(F.col("pos") > F.col("first_failure"), SKIPPED))
    return (
        join_lookup(records, first_failures, ["batch_id"], "left")
        .withColumn("error", error)
        .select(records.columns)
    )


def batch_statuses(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Return the total and applied record counts, first error and status of each batch, including empty ones.

    A batch that could not be unpacked carries a batch-level ``error``.
    """
    has_error = F.col("error").isNotNull()
    batch_rows = batches.select(
        [name for name in ("batch_id", "error") if name in batches.columns]
    )
    counts = (
        records.select("batch_id", "pos", "error")
        .unionByName(batch_rows, allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(
            F.count("pos").alias("n_records"),
            F.count(F.when(~has_error, F.col("pos"))).alias("n_applied"),
            F.min_by("error", F.when(has_error, F.coalesce("pos", F.lit(-1)))).alias(
                "error"
            ),
        )
    )
    status = F.printf(
        F.when(has_error, FAILURE_STATUS).otherwise(SUCCESS_STATUS), "n_records"
    )
    return counts.withColumn("status", status)


def flag_resends(rejected: DataFrame, applied: DataFrame) -> DataFrame:
    """Add a ``resend`` flag for skipped records, unless a later record with the same type and id was applied."""
    latest_applied = applied.groupBy(ID_TYPE, ID).agg(F.max("seq").alias("applied_seq"))
    is_superseded = F.coalesce(F.col("applied_seq") > stream_position(), F.lit(False))
    return join_lookup(rejected, latest_applied, [ID_TYPE, ID], "left").select(
        *rejected.columns,
        ((F.col("reason") == SKIPPED) & ~is_superseded).alias("resend"),
    )
