"""Audits that trace raw delivery through attribution into the report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_measures_or_zero, total
from adtally.operators import late, mappings
from adtally.operators.attribution import (
    LINE_ITEM_DAY_KEY,
    PLACEMENT_DAY_KEY,
    AttributionInputs,
    attribute_delivery,
    counts_with_import_details,
    creative_id,
    aggregate_line_item_days,
    count_metadata_rows,
    trace_attribution,
    with_import_details,
)
from adtally.operators.conflicts import CONFLICT, OFF_CALENDAR, OUTCOMES, VETOED
from adtally.operators.joins import join_date_ranges, join_null_safe
from adtally.operators.ranges import merge_ranges
from adtally.schemas import FACTS, MEASURES
from adtally.sources.scratch import ScratchDir


def _aggregate_placement_days(inputs: AttributionInputs) -> DataFrame:
    """Pre-aggregate facts that are attributed identically: same placement, day and metadata row count."""
    counts = counts_with_import_details(
        inputs.facts, count_metadata_rows(inputs.metadata), "left"
    )
    return counts.groupBy(*PLACEMENT_DAY_KEY, "copies").agg(
        F.sum("n_facts").alias("n_facts"), *sum_measures_or_zero()
    )


def trace_facts(inputs: AttributionInputs) -> DataFrame:
    """Return every fact with each mapping that covers it and the resulting attribution outcome."""
    facts = with_import_details(
        inputs.facts, count_metadata_rows(inputs.metadata), "left"
    )
    traced = trace_attribution(facts, inputs, salt_by=["ad_id", "date"])
    return traced.select(
        *FACTS.key, "li_code", "creative_rtb_id", "vendor", "outcome", *MEASURES
    )


def build_attribution_funnel(inputs: AttributionInputs) -> DataFrame:
    """Aggregate facts by day and outcome, counting each fact once under its best outcome across mappings."""
    placement_days = _aggregate_placement_days(inputs)
    outcomes = F.lit(list(OUTCOMES))
    return (
        trace_attribution(placement_days, inputs)
        .groupBy(placement_days.columns)
        .agg(
            F.min(F.array_position(outcomes, F.col("outcome")))
            .cast("int")
            .alias("best")
        )
        .groupBy("date", F.element_at(outcomes, F.col("best")).alias("outcome"))
        .agg(F.sum("n_facts").alias("n_facts"), *sum_measures_or_zero())
    )


def compute_withheld_delivery(inputs: AttributionInputs) -> DataFrame:
    """Sum each line item's delivery that is excluded because of conflicts or calendar gaps."""
    return (
        trace_attribution(_aggregate_placement_days(inputs), inputs)
        .filter(F.col("outcome").isin(CONFLICT, VETOED, OFF_CALENDAR))
        .drop("creative_rtb_id", "vendor")
        .distinct()
        .groupBy("li_code", "outcome")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count_distinct("date").alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *sum_measures_or_zero(),
        )
    )


def find_overcounted_days(inputs: AttributionInputs) -> DataFrame:
    """Find placement days whose facts the report counts more than once, with the excess per measure."""
    placement_days = _aggregate_placement_days(inputs)
    return (
        join_date_ranges(placement_days, inputs.claims(), ["placement_id"])
        .groupBy(placement_days.columns)
        .agg(F.sum("copies").alias("weight"))
        .filter(F.col("weight") > 1)
        .groupBy("placement_id", "date")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.max("weight").alias("max_weight"),
            *(
                total((F.col("weight") - 1) * F.col(name)).alias(f"excess_{name}")
                for name in MEASURES
            ),
        )
    )


def compute_partial_totals(inputs: AttributionInputs, scratch: ScratchDir) -> DataFrame:
    """Compute per-import subtotals for report rows that combine multiple imports.

    Refreshing one of these imports overwrites the row's total with that import's subtotal.
    """
    subtotals = scratch.save(
        aggregate_line_item_days(
            attribute_delivery(inputs, "import_record_id"), "import_record_id"
        )
    )
    totals = (
        subtotals.groupBy(*LINE_ITEM_DAY_KEY)
        .agg(
            F.count("*").alias("n_imports"),
            *(F.sum(name).alias(f"total_{name}") for name in MEASURES),
        )
        .filter(F.col("n_imports") > 1)
    )
    return join_null_safe(subtotals, totals, LINE_ITEM_DAY_KEY, "inner").select(
        "date",
        "li_code",
        creative_id(),
        "time_zone",
        "import_record_id",
        *MEASURES,
        *(f"total_{name}" for name in MEASURES),
    )


def find_unmapped_periods(facts: DataFrame, maps: DataFrame) -> DataFrame:
    """Find the contiguous date ranges in which a placement delivered without an active mapping."""
    placement_days = facts.groupBy("placement_id", "date").agg(
        F.count("*").alias("n_facts"), *sum_measures_or_zero()
    )
    unmapped_days = mappings.with_covering_flights(placement_days, maps, "left_anti")
    ranges = unmapped_days.withColumns(
        {"date_start": F.col("date"), "date_end": F.col("date")}
    )
    return merge_ranges(ranges, ["placement_id"], ["n_facts", *MEASURES])


def restatement_deltas(facts: DataFrame, late_facts: DataFrame) -> DataFrame:
    """Compute how loading the late-arriving facts would change each campaign's daily totals."""
    corrections = late.select_winning_corrections(
        facts,
        late.filter_complete_rows(late_facts).select(
            *FACTS.key, *late.PRECEDENCE_COLUMNS
        ),
    )
    is_new = F.col("former").isNull()
    measures_unchanged = F.struct(*MEASURES) == F.struct(
        *(f"former.{name}" for name in MEASURES)
    )
    return (
        corrections.filter(is_new | ~measures_unchanged)
        .groupBy("campaign_id", "date")
        .agg(
            F.count_if(is_new).alias("n_new"),
            F.count_if(~is_new).alias("n_changed"),
            *(
                (total(name) - total(f"former.{name}")).alias(f"{name}_delta")
                for name in MEASURES
            ),
        )
    )
