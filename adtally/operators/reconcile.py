"""Reconcile stored report rows with recomputed ones using upserts and soft deletes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import (
    extract_flight_id,
    requested_flight_id,
    requested_import_id,
)
from adtally.functions.measures import sum_measures
from adtally.functions.times import timestamp_literal
from adtally.operators.attribution import report_columns
from adtally.operators.joins import (
    DATE_SALT_COLUMN,
    repartition_by_date_salt,
    join_null_safe,
    join_lookup,
    join_date_salted_lookup,
)
from adtally.operators.triggers import filter_accepted, filter_by_id_type
from adtally.schemas import (
    FLIGHT,
    ID,
    ID_TYPE,
    IMPORT,
    LINE_ITEM,
    MEASURES,
    PROVIDER,
    REPORT,
)
from adtally.sources.scratch import ScratchDir


def is_owned() -> Column:
    """Match the main provider's rows, the only ones a refresh may change; the others were backfilled."""
    return F.col("provider") == PROVIDER


def exclude_deleted(report: DataFrame) -> DataFrame:
    """Return the rows visible to consumers, where ``is_deleted`` is false; nulls are excluded."""
    return report.filter(~F.col("is_deleted"))


def join_by_flight(df: DataFrame, flights: DataFrame, how: str) -> DataFrame:
    """Join a flight lookup table to daily rows, salting by date to handle skewed flights."""
    return join_lookup(df, flights, ["flight_id"], how, salt_by=["date"])


def get_owned_rows(report: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the rows that a refresh of ``flights`` may change."""
    return join_by_flight(report.filter(is_owned()), flights, "left_semi").select(
        report.columns
    )


def repeated_keys(df: DataFrame, key: Sequence[str] = REPORT.key) -> DataFrame:
    """Return duplicate keys and their counts as ``n_rows``, treating nulls as equal."""
    return (
        df.groupBy(*key).agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") > 1)
    )


def upsert(
    stored: DataFrame, fresh: DataFrame, key: Sequence[str] = REPORT.key
) -> DataFrame:
    """Insert the ``fresh`` rows, replacing all ``stored`` rows with the same key."""
    return join_null_safe(stored, fresh.select(*key), key, "left_anti").unionByName(
        fresh
    )


def keep_newest(report: DataFrame) -> DataFrame:
    """Deduplicate by key, preferring the latest update, then largest measures, then ``is_deleted`` false, true, null."""
    sort_key = F.struct(
        "updated_at", *MEASURES, (~F.col("is_deleted")).alias("is_live"), "is_deleted"
    )
    latest = report.groupBy(*REPORT.key).agg(F.max(sort_key).alias("best"))
    return latest.select(*REPORT.key, "best.*").select(REPORT.columns)


@dataclass(frozen=True)
class Changes:
    """The upserts and soft deletes that a refresh applies to the report.

    ``writes`` are report rows with distinct keys. ``swept`` holds the distinct ``flight_id`` values
    whose other owned rows are soft-deleted: they keep their measures, and ``updated_at`` is set to ``as_of``.
    """

    writes: DataFrame
    swept: DataFrame
    as_of: datetime

    def flights(self) -> DataFrame:
        """Return the affected flight ids, which may contain duplicates."""
        return self.writes.select("flight_id").union(self.swept)

    def matched(self, report: DataFrame) -> DataFrame:
        """Return the stored rows that ``writes`` replaces."""
        return join_null_safe(
            report, self.writes.select(*REPORT.key), REPORT.key, "left_semi"
        )

    def unmatched(self, report: DataFrame) -> DataFrame:
        """Return the stored rows that ``writes`` does not replace, including duplicates."""
        return join_null_safe(
            report, self.writes.select(*REPORT.key), REPORT.key, "left_anti"
        )

    def stale(self, report: DataFrame) -> DataFrame:
        """Return the stored rows to soft-delete, including those already deleted."""
        return self.unmatched(get_owned_rows(report, self.swept))

    def tombstone(self, df: DataFrame) -> DataFrame:
        """Soft-delete all owned rows of the ``swept`` flights, leaving other rows unchanged."""
        flagged = join_by_flight(
            df, self.swept.withColumn("is_swept", F.lit(True)), "left"
        )
        should_delete = F.col("is_swept") & is_owned()
        return flagged.withColumns(
            {
                "updated_at": F.when(
                    should_delete, timestamp_literal(self.as_of)
                ).otherwise(F.col("updated_at")),
                "is_deleted": F.when(should_delete, True).otherwise(
                    F.col("is_deleted")
                ),
            }
        ).select(REPORT.columns)

    def apply(self, report: DataFrame) -> DataFrame:
        """Return the report with these changes applied."""
        return self.tombstone(self.unmatched(report)).unionByName(self.writes)

    def change_set(self, report: DataFrame) -> DataFrame:
        """Return written rows as ``inserted``, and the date, flight and creative of stale rows as ``deleted``."""
        inserted = self.writes.select(F.lit("inserted").alias("action"), "*")
        deleted = self.stale(report).select(
            F.lit("deleted").alias("action"), "date", "flight_id", "creative_id"
        )
        return inserted.unionByName(deleted, allowMissingColumns=True)


def compute_full_changes(
    report: DataFrame, expected: DataFrame, excluded_flights: DataFrame, as_of: datetime
) -> Changes:
    """Compute the changes that make the report match ``expected`` for all flights except ``excluded_flights``."""
    flights = report.filter(is_owned()).select("flight_id").distinct()
    return Changes(
        writes=join_by_flight(expected, excluded_flights, "left_anti").select(
            REPORT.columns
        ),
        swept=flights.join(excluded_flights, "flight_id", "left_anti"),
        as_of=as_of,
    )


@dataclass(frozen=True)
class TriggerPositions:
    """The ``seq`` of the first or last accepted trigger for each import, flight and line item."""

    imports: DataFrame
    flights: DataFrame

    @classmethod
    def of(
        cls,
        triggers: DataFrame,
        agg_func: Callable[[Column | str], Column],
        scratch: ScratchDir,
    ) -> TriggerPositions:
        """Build the positions from ``triggers``, using ``agg_func`` to select one ``seq`` per scope."""
        accepted = filter_accepted(triggers)
        is_flight = F.col(ID_TYPE) == FLIGHT
        imports = filter_by_id_type(accepted, IMPORT).groupBy(
            requested_import_id().alias("import_record_id")
        )
        flights = (
            filter_by_id_type(accepted, LINE_ITEM, FLIGHT)
            .groupBy(ID_TYPE, ID)
            .agg(agg_func("seq").alias("seq"))
            .groupBy(requested_flight_id().alias("flight_id"))
            .agg(
                agg_func(F.when(is_flight, F.col("seq"))).alias("flight_seq"),
                agg_func("seq").alias("sweep_seq"),
                F.map_from_entries(
                    F.collect_list(F.when(~is_flight, F.struct(ID, "seq")))
                ).alias("line_items"),
            )
        )
        return cls(
            scratch.sized(imports.agg(agg_func("seq").alias("import_seq"))),
            scratch.sized(flights),
        )

    def tag(self, delivery: DataFrame) -> DataFrame:
        """Repartition by flight and date salt, adding ``import_seq``, ``line_item_seq``, ``flight_seq`` and ``sweep_seq``."""
        with_import_seq = join_lookup(
            delivery, self.imports, ["import_record_id"], "left", salt_by=["flight_id"]
        )
        tagged = join_date_salted_lookup(
            repartition_by_date_salt(with_import_seq, "flight_id"),
            self.flights,
            "flight_id",
        )
        return tagged.withColumn(
            "line_item_seq", F.try_element_at("line_items", "li_code")
        ).drop("line_items")


def compute_net_changes(
    attributed: DataFrame, triggers: DataFrame, as_of: datetime, scratch: ScratchDir
) -> Changes:
    """Compute the net effect of applying the accepted triggers sequentially in ``seq`` order.

    Each attributed delivery row is tagged with the last trigger that reads it. The highest tag for a
    report key is then the last trigger that writes the key, and the rows with that tag are exactly
    those it sums: all rows for a line item or flight trigger, only the import's rows for an import
    trigger. The report row is soft-deleted if a later trigger refreshes its flight without rewriting
    it. The cost therefore scales with the delivery in scope, not with the number of triggers.
    """
    last_triggers = TriggerPositions.of(triggers, F.max, scratch)
    tagged = last_triggers.tag(attributed.withColumn("flight_id", extract_flight_id()))
    tagged = tagged.withColumn(
        "seq", F.greatest("import_seq", "line_item_seq", "flight_seq")
    )

    key = ("date", "flight_id", "creative_rtb_id", "time_zone", DATE_SALT_COLUMN)
    is_deleted_later = F.coalesce(F.col("sweep_seq") > F.col("seq"), F.lit(False))
    last_writes = (
        tagged.filter(F.col("seq").isNotNull())
        .groupBy(*key, "seq", is_deleted_later.alias("is_swept"))
        .agg(*sum_measures())
        .groupBy(*key)
        .agg(
            *(F.max_by(name, "seq").alias(name) for name in MEASURES),
            F.min("is_swept").alias("is_swept"),
        )
    )
    writes = last_writes.select(
        report_columns(
            as_of, flight_id=F.col("flight_id"), is_deleted=F.col("is_swept")
        )
    )
    return Changes(
        writes, scratch.sized(last_triggers.flights.select("flight_id")), as_of
    )
