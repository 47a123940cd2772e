"""Trigger stream consumer that keeps the stored report up to date without failing on bad data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators import feed, pruning, scopes, triggers
from adtally.operators.attribution import AttributionInputs, attribute_delivery
from adtally.operators.joins import join_lookup
from adtally.plans.database import commit_refresh, steady_inputs
from adtally.plans.refresh import Refresh, read_validated_inputs, publish_changes
from adtally.schemas import ID, ID_TYPE, REPORT, TRIGGER_BATCHES, TableSpec
from adtally.session import run_concurrently
from adtally.sources.database import Database
from adtally.sources.folder import read_stream
from adtally.sources.ordered import in_file_order, number_rows
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Epoch, Log
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import Progress, for_each_epoch

BATCH_STATUS = TableSpec(
    "batch_status",
    {
        "batch_id": "bigint",
        "n_records": "bigint",
        "n_applied": "bigint",
        "error": "string",
        "status": "string",
    },
)
REJECTED_RECORDS = TableSpec(
    "rejected_records",
    {
        "batch_id": "bigint",
        "pos": "int",
        "data": "string",
        "reason": "string",
        ID_TYPE: "string",
        ID: "string",
    },
)
RECORD_ID_TYPES = {"batch_id": "bigint", "pos": "int"}
POSITION_TYPES = {"seq": "decimal(30,0)", **RECORD_ID_TYPES}
APPLIED_TRIGGERS = TableSpec(
    "applied_triggers",
    {**POSITION_TYPES, ID_TYPE: "string", ID: "string", "inputs": "string"},
)
# The feed has many rows per record, so it omits the wide ``seq`` column, which can be derived from batch and position.
TRIGGER_CHANGES = TableSpec(
    "trigger_changes", {**RECORD_ID_TYPES, **feed.CHANGE_TYPES, "inputs": "string"}
)


class OnError(StrEnum):
    """Policy for the remaining records in a batch after a record fails."""

    STOP = "stop"
    QUARANTINE = "quarantine"


def _decode_records(batches: DataFrame) -> DataFrame:
    """Decode records into triggers, selecting only the columns needed by the refresh and its logs."""
    return triggers.decode(batches).select(
        *POSITION_TYPES, "data", ID_TYPE, ID, "error"
    )


def _build_log_writers(
    warehouse: Warehouse,
    batches: DataFrame,
    records: DataFrame,
    epoch: Epoch,
    inputs_version: str | None = None,
) -> list[Callable]:
    """Return callables that log batch statuses, rejected records and applied triggers for ``batches``."""
    applied = triggers.filter_accepted(records).withColumn(
        "inputs", F.lit(inputs_version).cast("string")
    )
    return [
        lambda: warehouse.log(BATCH_STATUS).append(
            triggers.batch_statuses(batches, records), epoch
        ),
        lambda: warehouse.log(REJECTED_RECORDS).append(
            triggers.filter_rejected(records), epoch
        ),
        lambda: warehouse.log(APPLIED_TRIGGERS).append(applied, epoch),
    ]


class _LateBatchHandler:
    """Make out-of-order batches produce the same result as applying them in ``batch_id`` order.

    Refreshes overwrite rows, so it is enough to follow a late batch with a replay of the already applied
    triggers that have higher batch ids. Only triggers that used the current inputs version are replayed,
    since replaying them is idempotent. Relative to triggers that used older inputs, a late batch is
    applied in arrival order. The log is read once per stream start, and then only for late batches.
    """

    def __init__(self, applied_log: Log):
        self._applied = applied_log
        self._highest_batch_id: int | None = None

    def overtook(
        self, records: DataFrame, epoch: Epoch, inputs_version: str
    ) -> Column | None:
        """Return a predicate for the logged triggers to replay after ``records``, or None if no replay is needed."""
        min_batch_id, max_batch_id = records.agg(
            F.min("batch_id"), F.max("batch_id")
        ).first()
        if min_batch_id is None:
            return None
        max_seen_id = self._highest_batch_id
        if max_seen_id is None and epoch.number > 0:
            (max_seen_id,) = self._applied.before(epoch).agg(F.max("batch_id")).first()
        self._highest_batch_id = (
            max_batch_id if max_seen_id is None else max(max_seen_id, max_batch_id)
        )
        if max_seen_id is None or max_seen_id <= min_batch_id:
            return None
        return (F.col("batch_id") > min_batch_id) & (F.col("inputs") == inputs_version)


def _deduplicate_changes(changes: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Keep each trigger's changes from its latest epoch, as a replay after a late batch supersedes earlier ones."""
    if changes.filter(F.col("epoch") > 0).isEmpty():
        return changes
    entries = changes.select("stream", "batch_id", "pos", "epoch").distinct()
    is_superseded = F.col("epoch") < F.max("epoch").over(
        Window.partitionBy("stream", "batch_id", "pos")
    )
    superseded = scratch.save(
        entries.withColumn("is_old", is_superseded)
        .filter("is_old")
        .select(entries.columns)
    )
    return join_lookup(
        changes, superseded, entries.columns, "left_anti", salt_by=["date"]
    )


def start_refresh(
    batches: DataFrame,
    warehouse: Warehouse,
    progress: Progress,
    on_error: OnError = OnError.STOP,
    as_of: datetime | None = None,
    publish: bool = False,
) -> StreamingQuery:
    """Apply a stream of trigger batches to the warehouse's report, ordered by batch id and position.

    Inputs are reloaded and validated for every micro-batch, so each trigger takes effect once, using the
    facts and mappings available at processing time. Rows are timestamped with ``as_of``, which defaults to
    the current time. Batch and record outcomes are logged to ``batch_status``, ``rejected_records`` and
    ``applied_triggers``. If ``publish`` is set, the changed rows are also appended to the change feed.
    """
    report, applied_log, change_log = warehouse.table(REPORT), *map(
        warehouse.log, (APPLIED_TRIGGERS, TRIGGER_CHANGES)
    )
    late_batch_handler = _LateBatchHandler(applied_log)

    def process_micro_batch(
        micro_batch: DataFrame, epoch: Epoch, scratch: ScratchDir
    ) -> None:
        if report.has_applied(epoch):
            return
        records, (version, inputs) = run_concurrently(
            warehouse.spark,
            lambda: scratch.save(_decode_records(micro_batch)).withColumn(
                "is_new", F.lit(True)
            ),
            lambda: (warehouse.inputs_version(), read_validated_inputs(warehouse)),
        )
        changes_to_revert = None
        if (
            replay_filter := late_batch_handler.overtook(records, epoch, version)
        ) is not None:
            replayed_triggers = (
                applied_log.before(epoch)
                .filter(replay_filter)
                .select(*POSITION_TYPES, ID_TYPE, ID)
            )
            records = records.unionByName(replayed_triggers, allowMissingColumns=True)
            if publish:
                changes_to_revert = _deduplicate_changes(
                    change_log.before(epoch).filter(replay_filter), scratch
                )
                changes_to_revert = changes_to_revert.withColumn(
                    "seq", triggers.stream_position()
                )
        refresh = Refresh.prepare(inputs, records, scratch, on_error == OnError.STOP)
        changes, *_ = run_concurrently(
            warehouse.spark,
            lambda: refresh.changes(as_of or datetime.now(UTC)),
            *_build_log_writers(
                warehouse,
                micro_batch,
                refresh.triggers.filter("is_new"),
                epoch,
                version,
            ),
        )
        if publish:
            change_log.append(
                refresh.feed(report, changes, changes_to_revert).withColumn(
                    "inputs", F.lit(version)
                ),
                epoch,
            )
        # Commit the report last: once it records the epoch, replaying the micro-batch is a no-op.
        run_concurrently(
            warehouse.spark,
            lambda: publish_changes(warehouse, changes, epoch),
            warehouse.index_facts,
        )

    read_validated_inputs(warehouse)
    return for_each_epoch(batches, progress, process_micro_batch)


def change_feed(warehouse: Warehouse) -> DataFrame:
    """Return the rows tombstoned and inserted by each applied record. Replaying them in order rebuilds the report."""
    changes = _deduplicate_changes(
        warehouse.log(TRIGGER_CHANGES).entries(), ScratchDir(warehouse.spark)
    )
    return changes.select("batch_id", "pos", "action", *REPORT.columns)


def start_database_refresh(
    batches: DataFrame,
    database: Database,
    log_dir: str,
    progress: Progress,
    on_error: OnError = OnError.STOP,
    as_of: datetime | None = None,
    per_transaction: int | None = None,
) -> StreamingQuery:
    """Like ``start_refresh``, but with the inputs and report in a database. Logs are written to ``log_dir``.

    Live tables may change at any time, so late batches are always applied in arrival order. A micro-batch
    replayed after a restart is applied again, which is idempotent.
    """
    log_warehouse = Warehouse(database, log_dir)
    stop_on_error = on_error == OnError.STOP

    def process_micro_batch(
        micro_batch: DataFrame, epoch: Epoch, scratch: ScratchDir
    ) -> None:
        records = scratch.save(_decode_records(micro_batch))
        refresh = Refresh.prepare(
            steady_inputs(database, scratch), records, scratch, stop_on_error
        )
        outcomes = commit_refresh(
            database,
            refresh,
            as_of or datetime.now(UTC),
            per_transaction,
            stop_on_error,
        )
        run_concurrently(
            database.spark,
            *_build_log_writers(log_warehouse, micro_batch, outcomes, epoch),
        )

    return for_each_epoch(batches, progress, process_micro_batch)


def refresh_from_folder(
    spark: SparkSession,
    stream_dir: str,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    on_error: OnError = OnError.STOP,
    as_of: datetime | None = None,
) -> DataFrame:
    """Apply the batches added to ``stream_dir`` since the last run and return the report."""
    warehouse = Warehouse.open(spark, input_dir, output_dir)
    batches = read_stream(spark, stream_dir, TRIGGER_BATCHES)
    start_refresh(
        batches, warehouse, Progress(checkpoint_dir), on_error, as_of
    ).awaitTermination()
    return warehouse.read(REPORT)


def validate_records(
    batches: DataFrame, inputs: AttributionInputs, scratch: ScratchDir
) -> DataFrame:
    """Set each record's ``error`` as the consumer would, without computing its report rows."""
    pruned_inputs = pruning.prune_for_shared_flights(inputs, scratch)
    collisions = scopes.find_colliding_scopes(
        attribute_delivery(pruned_inputs, "import_record_id"), inputs.maps
    )
    return triggers.skip_after_first_error(
        scratch.save(scopes.flag_collisions(triggers.decode(batches), collisions))
    )


def start_screening(
    batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Start a validation-only stream that writes the consumer's logs without updating the report."""

    def process_micro_batch(
        micro_batch: DataFrame, epoch: Epoch, scratch: ScratchDir
    ) -> None:
        outcomes = validate_records(micro_batch, warehouse.inputs(), scratch)
        run_concurrently(
            warehouse.spark,
            *_build_log_writers(warehouse, micro_batch, outcomes, epoch),
            warehouse.index_facts,
        )

    return for_each_epoch(batches, progress, process_micro_batch)


def _read_flagged_rejects(warehouse: Warehouse) -> DataFrame:
    return triggers.flag_resends(
        warehouse.log(REJECTED_RECORDS).read(), warehouse.log(APPLIED_TRIGGERS).read()
    )


def rejected_records(warehouse: Warehouse) -> DataFrame:
    """Return the logged rejected records, flagging those that still need a retry."""
    return _read_flagged_rejects(warehouse).drop(ID_TYPE, ID)


def build_retry_requests(warehouse: Warehouse) -> DataFrame:
    """Build a request table to retry skipped records, deduplicated by id and ordered by last skipped position."""
    pending_retries = _read_flagged_rejects(warehouse).filter("resend")
    retry_ids = pending_retries.groupBy(ID_TYPE, ID).agg(
        F.max(triggers.stream_position()).alias("position")
    )
    return number_rows(
        ScratchDir(warehouse.spark).save(in_file_order(retry_ids, "position")), "seq"
    ).drop("position")
