"""Build report rows from raw delivery by attributing each placement's impressions and clicks to line items."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import extract_flight_id
from adtally.functions.measures import sum_measures
from adtally.functions.times import timestamp_literal
from adtally.operators import mappings
from adtally.operators.conflicts import FALLBACK, NO_METADATA, OFF_CALENDAR, UNMAPPED
from adtally.operators.joins import join_date_ranges, join_lookup
from adtally.schemas import (
    CALENDAR,
    CONFLICTS,
    FACTS,
    IMPORT_METADATA,
    MAPS,
    MEASURES,
    PROVIDER,
    TableSpec,
)
from adtally.session import fits_broadcast
from adtally.sources.source import require_columns

if TYPE_CHECKING:
    from adtally.operators.pruning import FactSelection

INPUT_TABLES = (FACTS, IMPORT_METADATA, MAPS, CONFLICTS, CALENDAR)

PLACEMENT_DAY_KEY = ("placement_id", "date")

# The only fact columns that attribution reads.
FACT_COLUMNS = ("import_record_id", *PLACEMENT_DAY_KEY, *MEASURES)

# Required columns for each input table.
INPUT_COLUMNS = {
    FACTS: FACT_COLUMNS,
    IMPORT_METADATA: ("import_record_id", "report_time_zone"),
    MAPS: (*MAPS.key, "is_deleted"),
    CONFLICTS: ("li_code", "li_code_2", "date_start", "date_end"),
    CALENDAR: ("report_date",),
}

# Grouping key for aggregating delivery into report rows.
LINE_ITEM_DAY_KEY = ("date", "li_code", "creative_rtb_id", "time_zone")


@dataclass(frozen=True)
class AttributionInputs:
    """The five input tables that determine the expected report.

    Flight totals require a calendar. ``facts_near`` is an optional reader that returns a superset of the
    selected facts, for sources where that is cheaper than filtering ``facts``.
    """

    facts: DataFrame
    metadata: DataFrame
    maps: DataFrame
    conflicts: DataFrame
    calendar: DataFrame | None = None
    facts_near: Callable[[FactSelection], DataFrame] | None = None

    @classmethod
    def load(cls, read: Callable[[TableSpec], DataFrame]) -> AttributionInputs:
        return cls(
            *(
                require_columns(read(spec), spec, INPUT_COLUMNS[spec])
                for spec in INPUT_TABLES
            )
        )

    def claims(self) -> DataFrame:
        return mappings.claims(self.maps, self.conflicts, self.calendar)


def with_import_details(
    df: DataFrame, import_details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join import details to facts or placement days, salting to mitigate skew from large imports."""
    return join_lookup(
        df, import_details, ["import_record_id"], how, salt_by=PLACEMENT_DAY_KEY
    )


def aggregate_import_days(facts: DataFrame) -> DataFrame:
    """Aggregate facts by import, placement and day, the finest grain that attribution needs."""
    return facts.groupBy("import_record_id", *PLACEMENT_DAY_KEY).agg(
        F.count("*").alias("n_facts"), *sum_measures()
    )


def _is_aggregated(facts: DataFrame) -> bool:
    return "n_facts" in facts.columns


def counts_with_import_details(
    facts: DataFrame, import_details: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join like ``with_import_details``, for callers that then sum ``n_facts`` and the measures.

    If the join requires a shuffle, pre-aggregate the facts unless ``aggregate_import_days`` already has.
    """
    if _is_aggregated(facts):
        return with_import_details(facts, import_details, how)
    unaggregated = facts.select(*FACT_COLUMNS, F.lit(1).alias("n_facts"))
    counts = (
        unaggregated if fits_broadcast(import_details) else aggregate_import_days(facts)
    )
    return with_import_details(counts, import_details, how)


def aggregate_by_time_zone(
    facts: DataFrame, metadata: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate facts by placement, day and import ``time_zone``, counting each fact once per metadata row.

    Facts without metadata are dropped. ``extra_keys`` lists additional metadata columns to group by.
    This reduces each placement to a few rows per day before the join to mappings. Input from
    ``aggregate_import_days`` is already that small, so it is not shuffled again to sum across imports.
    """
    dimensions = ["time_zone", *extra_keys]
    time_zones = (
        metadata.withColumnRenamed("report_time_zone", "time_zone")
        .groupBy(*dict.fromkeys(["import_record_id", *dimensions]))
        .agg(F.count("*").alias("copies"))
    )
    weighted_measures = [
        (F.col(name) * F.col("copies")).alias(name) for name in MEASURES
    ]
    delivery = counts_with_import_details(facts, time_zones).select(
        *PLACEMENT_DAY_KEY, *dimensions, *weighted_measures
    )
    if _is_aggregated(facts):
        return delivery
    return delivery.groupBy(*PLACEMENT_DAY_KEY, *dimensions).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def attribute_delivery(inputs: AttributionInputs, *extra_keys: str) -> DataFrame:
    """Return all reportable delivery by line item, creative, time zone, placement and day.

    A fact counts once per matching claim. Creative rows and flight totals are computed in a
    single pass over the facts; flight totals have a null ``creative_rtb_id``.
    """
    attributed = join_date_ranges(
        aggregate_by_time_zone(inputs.facts, inputs.metadata, *extra_keys),
        inputs.claims(),
        ["placement_id"],
    )
    return attributed.select(*LINE_ITEM_DAY_KEY, "placement_id", *extra_keys, *MEASURES)


def aggregate_line_item_days(attributed: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate attributed delivery by day, line item, creative and time zone."""
    return attributed.groupBy(*extra_keys, *LINE_ITEM_DAY_KEY).agg(*sum_measures())


def has_creative() -> Column:
    """Return whether delivery is reported per creative rather than only in a flight total."""
    return F.col("creative_rtb_id").isNotNull()


def creative_id() -> Column:
    """Cast ``creative_rtb_id`` to the report's string ``creative_id`` column."""
    return F.col("creative_rtb_id").cast("string").alias("creative_id")


def report_columns(as_of: datetime, **overrides: Column) -> list[Column]:
    """Build the nine report columns for line item days. Defaults: not deleted, updated at ``as_of``, main provider."""
    columns = {
        "date": F.col("date"),
        "flight_id": extract_flight_id(),
        "creative_id": creative_id(),
        "impressions": F.col("impressions"),
        "clicks": F.col("clicks"),
        "provider": F.lit(PROVIDER),
        "time_zone": F.col("time_zone"),
        "updated_at": timestamp_literal(as_of),
        "is_deleted": F.lit(False),
    }
    return [column.alias(name) for name, column in (columns | overrides).items()]


def build_expected_report(inputs: AttributionInputs, as_of: datetime) -> DataFrame:
    """Build the full expected report. Line items that share a flight keep separate rows."""
    return aggregate_line_item_days(attribute_delivery(inputs)).select(
        report_columns(as_of)
    )


def with_logged_vendor(metadata: DataFrame, import_log: DataFrame) -> DataFrame:
    """Return each metadata row's time zone and logged ``vendor``, dropping imports missing from the log."""
    vendors = import_log.select(F.col("id").alias("import_record_id"), "vendor")
    return join_lookup(
        metadata.select("import_record_id", "report_time_zone"),
        vendors,
        ["import_record_id"],
    )


def build_expected_report_by_vendor(
    inputs: AttributionInputs, as_of: datetime
) -> DataFrame:
    """Build the report with the metadata's ``vendor`` as each import's provider, using only that vendor's mappings."""
    vendor_delivery = aggregate_by_time_zone(inputs.facts, inputs.metadata, "vendor")
    attributed = join_date_ranges(
        vendor_delivery, inputs.claims(), ["placement_id", "vendor"]
    )
    return aggregate_line_item_days(attributed, "vendor").select(
        report_columns(as_of, provider=F.col("vendor"))
    )


def count_metadata_rows(metadata: DataFrame) -> DataFrame:
    """Count the metadata rows per import, as ``copies``."""
    return metadata.groupBy("import_record_id").agg(F.count("*").alias("copies"))


def trace_attribution(
    df: DataFrame, inputs: AttributionInputs, salt_by: Sequence[str] = ()
) -> DataFrame:
    """Join facts or placement days to every matching mapping and add the attribution ``outcome``.

    ``df`` must include ``copies``, the metadata row count (null if there is no metadata). No rows are
    dropped: unmatched rows are kept with a null line item.
    """
    periods = mappings.with_placement_id(
        mappings.build_mapping_periods(inputs.maps, inputs.conflicts)
    )
    joined = join_date_ranges(df, periods, ["placement_id"], "left", salt_by=salt_by)
    outcome = (
        F.when(F.col("copies").isNull(), NO_METADATA)
        .when(F.col("outcome").isNull(), UNMAPPED)
        .when(
            (F.col("outcome") == FALLBACK) & F.col("report_date").isNull(), OFF_CALENDAR
        )
        .otherwise(F.col("outcome"))
    )
    with_calendar = joined.join(
        inputs.calendar, F.col("date") == F.col("report_date"), "left"
    )
    return with_calendar.select(
        *df.columns, "li_code", "creative_rtb_id", "vendor", outcome.alias("outcome")
    )
