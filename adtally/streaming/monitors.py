"""Monitoring jobs for the trigger stream. Each maintains one warehouse table.

Late records are never dropped, so there are no watermarks. Simple counts use Spark's streaming
aggregation. Distinct counts, chained aggregations, sessionization and outer joins would require a
watermark, so they store mergeable partial aggregates in a table instead.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.ids import requested_import_id
from adtally.functions.measures import total
from adtally.functions.times import floor_minutes, millis_between
from adtally.operators import triggers
from adtally.operators.joins import join_lookup
from adtally.operators.ranges import merge_ranges
from adtally.operators.reconcile import upsert
from adtally.schemas import ID, ID_TYPE, IMPORT, PROVIDER, TableSpec
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Epoch
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import Progress, for_each_epoch, start_table_merge

LATENESS_THRESHOLD = timedelta(hours=1)
ALARM_WINDOW = "60 minutes"
ALARM_SLIDE = "15 minutes"
ALARM_BAD_RECORDS = 3
BURST_GAP_MINUTES = 10
ANNOUNCEMENT_WINDOW = timedelta(hours=24)

HOURLY_IDS = TableSpec(
    "hourly_trigger_ids",
    {
        "hour_start": "timestamp_ntz",
        "kind": "string",
        ID: "string",
        "n_records": "bigint",
        "n_late": "bigint",
    },
    key=("hour_start", "kind", ID),
    bucket_by=ID,
    day_by="hour_start",
)
ALARMS = TableSpec(
    "error_alarms",
    {
        "window_start": "timestamp_ntz",
        "n_records": "bigint",
        "n_bad": "bigint",
        "n_bad_batches": "bigint",
    },
    key=("window_start",),
    day_by="window_start",
)
WINDOW_COUNTS = replace(ALARMS, name="error_window_counts")
REDELIVERIES = TableSpec(
    "redeliveries",
    {
        "sequence_number": "string",
        "n_deliveries": "bigint",
        "first_batch_id": "bigint",
        "last_batch_id": "bigint",
    },
    key=("sequence_number",),
    bucket_by="sequence_number",
)
BURSTS = TableSpec(
    "trigger_bursts",
    {
        ID_TYPE: "string",
        ID: "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "n_records": "bigint",
    },
    key=(ID_TYPE, ID, "first_at"),
    bucket_by=ID,
)
# Rows with finished_at are per-import aggregates. The rest are pending triggers not yet matched to an import.
ANNOUNCEMENTS = TableSpec(
    "import_announcements",
    {
        "import_record_id": "bigint",
        "finished_at": "timestamp_ntz",
        "n_triggers": "bigint",
        "first_trigger_at": "timestamp_ntz",
    },
    bucket_by="import_record_id",
)


def _decode_timestamped_records(batches: DataFrame) -> DataFrame:
    return triggers.decode(batches).filter(F.col("arrived_at").isNotNull())


def start_rates(
    batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Count records and late deliveries by arrival hour, trigger type and id."""
    records = _decode_timestamped_records(batches).select(
        floor_minutes("arrived_at", 60).alias("hour_start"),
        F.coalesce(ID_TYPE, F.lit("invalid")).alias("kind"),
        ID,
        F.lit(1).alias("n_records"),
        (F.col("received_at") > F.col("arrived_at") + F.lit(LATENESS_THRESHOLD))
        .cast("int")
        .alias("n_late"),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*HOURLY_IDS.key).agg(
            F.sum("n_records").alias("n_records"), F.sum("n_late").alias("n_late")
        )

    table = warehouse.table(HOURLY_IDS)
    return start_table_merge(
        records,
        progress,
        table,
        lambda stored, new: sum_counts(stored.unionByName(new)),
        sum_counts,
    )


def hourly_rates(warehouse: Warehouse) -> DataFrame:
    """Return the current counts of records, distinct ids and late deliveries by hour and trigger type."""
    return (
        warehouse.read(HOURLY_IDS)
        .groupBy("hour_start", "kind")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count(ID).alias("n_ids"),
            F.sum("n_late").alias("n_late"),
        )
    )


def start_alarms(
    batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Upsert a row into ``error_alarms`` for each one-hour sliding window that reaches the error threshold."""
    counts = warehouse.table(WINDOW_COUNTS)
    alarms = warehouse.table(ALARMS)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start").agg(
            *(total(name).alias(name) for name in ALARMS.columns[1:])
        )

    def process_batch(batch_df: DataFrame, epoch: Epoch, scratch: ScratchDir) -> None:
        batch_counts = (
            triggers.decode(batch_df)
            .groupBy("batch_id", "received_at")
            .agg(F.count("*").alias("n_records"), F.count("error").alias("n_bad"))
            .withColumn("n_bad_batches", (F.col("n_bad") > 0).cast("bigint"))
            .withColumn(
                "window_start",
                F.window("received_at", ALARM_WINDOW, ALARM_SLIDE)["start"],
            )
        )
        new_counts = scratch.save(sum_counts(batch_counts))
        counts.update(
            lambda stored: sum_counts(stored.unionByName(new_counts)),
            near=new_counts,
            epoch=epoch,
        )
        alarm_windows = scratch.save(
            counts.read(near=new_counts).filter(F.col("n_bad") >= ALARM_BAD_RECORDS)
        )
        alarms.update(
            lambda stored: upsert(stored, alarm_windows, ALARMS.key),
            near=alarm_windows,
            epoch=epoch,
        )

    return for_each_epoch(batches, progress, process_batch)


def start_redeliveries(
    batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Upsert a row into ``redeliveries`` for each sequence number delivered more than once."""
    deliveries = (
        triggers.explode_batches(batches)
        .filter(F.col("sequence_number").isNotNull())
        .groupBy("sequence_number")
        .agg(F.count("*"), F.min("batch_id"), F.max("batch_id"))
        .toDF(*REDELIVERIES.columns)
    )
    duplicates = deliveries.filter(F.col("n_deliveries") > 1)
    merge = partial(upsert, key=REDELIVERIES.key)
    return start_table_merge(
        duplicates, progress, warehouse.table(REDELIVERIES), merge, output_mode="update"
    )


def start_bursts(
    batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Sessionize each id's triggers by inactivity gap and maintain the result in ``trigger_bursts``.

    A late record can extend an existing burst or merge two bursts.
    """

    def aggregate_by_slot(records: DataFrame) -> DataFrame:
        # A time slot is no longer than the inactivity gap, so it never spans two bursts, even for a hot key.
        return (
            records.groupBy(
                ID_TYPE,
                ID,
                floor_minutes("arrived_at", BURST_GAP_MINUTES).alias("slot"),
            )
            .agg(F.min("arrived_at"), F.max("arrived_at"), F.count("*"))
            .drop("slot")
            .toDF(*BURSTS.columns)
        )

    def merge_bursts(stored: DataFrame, new: DataFrame) -> DataFrame:
        gap = timedelta(minutes=BURST_GAP_MINUTES)
        return merge_ranges(
            stored.unionByName(new),
            [ID_TYPE, ID],
            ["n_records"],
            "first_at",
            "last_at",
            gap,
        )

    return start_table_merge(
        triggers.filter_accepted(_decode_timestamped_records(batches)),
        progress,
        warehouse.table(BURSTS),
        merge_bursts,
        aggregate_by_slot,
    )


def _match_announcements(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Aggregate triggers into their completed import's row, keeping unmatched triggers pending."""
    combined = stored.unionByName(new)
    completed_imports = combined.select("import_record_id", "finished_at").dropna()
    joined = join_lookup(
        combined.drop("finished_at"), completed_imports, ["import_record_id"], "left"
    )
    is_pending = F.col("finished_at").isNull()
    trigger_time = F.col("first_trigger_at")
    should_count = is_pending | trigger_time.between(
        F.col("finished_at"), F.col("finished_at") + F.lit(ANNOUNCEMENT_WINDOW)
    )
    return joined.groupBy(
        "import_record_id", "finished_at", F.when(is_pending, trigger_time)
    ).agg(
        total(F.when(should_count, F.col("n_triggers"))).alias("n_triggers"),
        F.min(F.when(should_count, trigger_time)).alias("first_trigger_at"),
    )


def start_announcements(
    import_log: DataFrame, batches: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Match imports to triggers within 24 hours after completion, regardless of which is processed first."""
    completed_imports = import_log.filter(
        (F.col("vendor") == PROVIDER)
        & (F.col("status") == "COMPLETE")
        & F.col("finished_at").isNotNull()
    ).select(F.col("id").alias("import_record_id"), "finished_at")
    import_triggers = triggers.filter_by_id_type(
        _decode_timestamped_records(batches), IMPORT
    ).select(
        requested_import_id().alias("import_record_id"),
        F.lit(1).cast("bigint").alias("n_triggers"),
        F.col("arrived_at").alias("first_trigger_at"),
    )
    combined = completed_imports.unionByName(import_triggers, allowMissingColumns=True)
    return start_table_merge(
        combined, progress, warehouse.table(ANNOUNCEMENTS), _match_announcements
    )


def announcement_lags(warehouse: Warehouse) -> DataFrame:
    """Return each completed import's trigger count and lag; ``n_triggers`` is 0 if none has matched yet."""
    completed_imports = warehouse.read(ANNOUNCEMENTS).filter(
        F.col("finished_at").isNotNull()
    )
    return completed_imports.withColumn(
        "lag_ms", millis_between("finished_at", "first_trigger_at")
    )
