"""Change feed of the rows each trigger inserts and tombstones, given the report state after all earlier triggers.

A refresh never removes a key, and writing a key leaves it with exactly one row. The only state a trigger
needs is therefore each key's initial row count and the first trigger that wrote it, so a single query
plan can process any number of triggers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.ids import (
    extract_flight_id,
    requested_flight_id,
    canonical_scope_id,
)
from adtally.functions.measures import sum_measures
from adtally.operators.attribution import creative_id, report_columns
from adtally.operators.joins import DATE_SALT_COLUMN, tiled_join, join_null_safe
from adtally.operators.reconcile import TriggerPositions, get_owned_rows
from adtally.operators.triggers import filter_accepted
from adtally.schemas import ID, ID_TYPE, IMPORT, LINE_ITEM, MEASURES, REPORT
from adtally.sources.scratch import ScratchDir

INSERTED, DELETED = "inserted", "deleted"

KEY = ["flight_id", "date", "creative_id", "time_zone"]

# Report columns populated in a delete record.
DELETED_COLUMNS = ("date", "flight_id", "creative_id")

# Join key matching a trigger to the report keys its import contributes to, or to all keys of its flight.
SUBJECT_KEY = ["subject", "is_import"]

# Change record schema. ``n_before`` is the key's row count immediately before the change.
CHANGE_TYPES = {"action": "string", **REPORT.types, "n_before": "bigint"}


def count_rows_by_key(report: DataFrame, flights: DataFrame) -> DataFrame:
    """Return partial counts (``n_stored``) that sum to the owned row count per key. ``flights`` must be distinct."""
    return get_owned_rows(report, flights).select(
        *KEY, F.lit(1).cast("bigint").alias("n_stored")
    )


def rewind_key_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Reconstruct the per-key row counts before ``changes``, which must be the most recently published changes."""
    previous_counts = (
        changes.filter(F.col("action") == INSERTED)
        .groupBy(*KEY)
        .agg(F.min_by("n_before", "seq").alias("earlier"))
    )
    joined = join_null_safe(
        counts.groupBy(*KEY).agg(F.sum("n_stored").alias("n_stored")),
        previous_counts,
        KEY,
        "left",
    )
    return joined.select(*KEY, F.coalesce("earlier", "n_stored").alias("n_stored"))


def _keys_by_subject(
    attributed: DataFrame, counts: DataFrame, first_positions: TriggerPositions
) -> DataFrame:
    """Return stored or written keys by subject, with their ``n_stored`` and the ``first_seq`` that writes them.

    A key has one row per contributing import, with that import's totals. For its flight, it has one row per
    contributing line item, or a single row if there is none. Only one flight row lists all line items in ``feeders``.
    """
    delivery = attributed.select(
        "*", extract_flight_id().alias("flight_id"), creative_id()
    ).drop("creative_rtb_id")
    contributions = (
        first_positions.tag(delivery.unionByName(counts, allowMissingColumns=True))
        .withColumn(
            "seq",
            F.when(
                F.isnotnull("li_code"),
                F.least("import_seq", "line_item_seq", "flight_seq"),
            ),
        )
        .filter(F.isnotnull("seq") | F.isnotnull("n_stored"))
        .groupBy(*KEY, DATE_SALT_COLUMN, "li_code", "import_record_id")
        .agg(
            *sum_measures(),
            F.min("seq").alias("seq"),
            F.sum("n_stored").alias("n_stored"),
        )
    )
    ordered_window = Window.partitionBy(*KEY, DATE_SALT_COLUMN).orderBy(
        F.desc("li_code"), "import_record_id"
    )
    key_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_item_window = (
        Window.partitionBy(*KEY, DATE_SALT_COLUMN)
        .orderBy(F.desc("li_code"))
        .rangeBetween(0, 0)
    )
    is_first_row = F.row_number().over(ordered_window) == 1
    keys = contributions.select(
        *KEY,
        "li_code",
        "import_record_id",
        *MEASURES,
        F.coalesce(F.sum("n_stored").over(key_window), F.lit(0)).alias("n_stored"),
        F.min("seq").over(key_window).alias("first_seq"),
        F.when(is_first_row, F.collect_set("li_code").over(key_window)).alias(
            "feeders"
        ),
        (
            is_first_row | (F.lag("li_code").over(ordered_window) != F.col("li_code"))
        ).alias("opens_line_item"),
        *(F.sum(name).over(line_item_window).alias(f"all_{name}") for name in MEASURES),
    )
    is_import = F.col("is_import")
    return (
        keys.withColumn("is_import", F.explode(F.lit([False, True])))
        .filter(
            F.when(is_import, F.isnotnull("import_record_id")).otherwise(
                F.col("opens_line_item")
            )
        )
        .select(
            F.when(is_import, F.col("import_record_id").cast("string"))
            .otherwise(F.col("flight_id"))
            .alias("subject"),
            *("is_import", *KEY, "li_code", "n_stored", "first_seq"),
            F.when(~is_import, F.sort_array("feeders")).alias("feeders"),
            *(
                F.when(is_import, F.col(name))
                .otherwise(F.col(f"all_{name}"))
                .alias(name)
                for name in MEASURES
            ),
        )
    )


def compute_trigger_changes(
    attributed: DataFrame,
    triggers: DataFrame,
    counts: DataFrame,
    as_of: datetime,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each accepted trigger's changes with its position, given the key ``counts`` before the first trigger.

    An ``inserted`` row is a full report row; a ``deleted`` row has only the date, flight and creative.
    """
    position_cols = [
        name for name in ("seq", "batch_id", "pos") if name in triggers.columns
    ]
    accepted_triggers = filter_accepted(triggers).select(
        *position_cols,
        F.coalesce(requested_flight_id(), canonical_scope_id()).alias("subject"),
        (F.col(ID_TYPE) == IMPORT).alias("is_import"),
        F.when(F.col(ID_TYPE) == LINE_ITEM, F.col(ID)).alias("only"),
    )
    keys = scratch.save(
        _keys_by_subject(
            attributed, counts, TriggerPositions.of(triggers, F.min, scratch)
        )
    )

    # In an accepted trigger's scope, at most one line item contributes to a key, so the key is inserted at most once.
    target_li_code = F.col("only")
    is_insert = F.isnotnull("li_code") & (
        target_li_code.isNull() | (target_li_code == F.col("li_code"))
    )
    is_delete = F.when(target_li_code.isNull(), F.array_size("feeders") == 0).otherwise(
        ~F.array_contains("feeders", target_li_code)
    )
    n_before = F.when(F.col("first_seq") < F.col("seq"), 1).otherwise(F.col("n_stored"))
    n_changes = F.when(is_insert, 1).when(is_delete, F.col("n_before")).cast("int")
    action = F.explode(
        F.array_repeat(F.when(is_insert, INSERTED).otherwise(DELETED), n_changes)
    ).alias("action")
    is_full_row = F.col("action") == INSERTED
    return (
        tiled_join(accepted_triggers, keys, SUBJECT_KEY, scratch)
        .withColumn("n_before", n_before)
        .select(
            *position_cols,
            action,
            *report_columns(as_of, **{name: F.col(name) for name in KEY}),
            "n_before",
        )
        .withColumns(
            {
                name: F.when(is_full_row, F.col(name))
                for name in REPORT.columns
                if name not in DELETED_COLUMNS
            }
        )
    )
