"""Dry runs that compute what refresh requests would read and change, without applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import extract_flight_id, requested_flight_id
from adtally.functions.measures import total
from adtally.operators import mappings, pruning
from adtally.operators.attribution import (
    AttributionInputs,
    creative_id,
    aggregate_line_item_days,
)
from adtally.operators.graphs import connected_components
from adtally.operators.joins import join_date_ranges, join_null_safe, join_lookup
from adtally.operators.reconcile import is_owned, exclude_deleted
from adtally.operators.scopes import (
    attribute_for,
    delivery_by_request,
    facts_in_scope,
    imports_in_scope,
    maps_in_scope,
    count_rows_by_request,
)
from adtally.operators.triggers import filter_accepted, distinct_ids, filter_by_id_type
from adtally.schemas import FLIGHT, ID, ID_TYPE, IMPORT, LINE_ITEM, MAPS
from adtally.sources.scratch import ScratchDir

REQUEST_KEY = [ID_TYPE, ID]


def _expected_keys(inputs: AttributionInputs, ids: DataFrame) -> DataFrame:
    """Return the report keys that each id would write. Colliding keys appear as duplicates."""
    daily_totals = aggregate_line_item_days(
        delivery_by_request(inputs, ids), *REQUEST_KEY
    )
    return daily_totals.select(
        *REQUEST_KEY,
        "date",
        extract_flight_id().alias("flight_id"),
        creative_id(),
        "time_zone",
    )


def _requested_flights(ids: DataFrame) -> DataFrame:
    return filter_by_id_type(ids, LINE_ITEM, FLIGHT).withColumn(
        "flight_id", requested_flight_id()
    )


def get_affected_flights(inputs: AttributionInputs, triggers: DataFrame) -> DataFrame:
    """Return the expected row count per accepted trigger and flight, and whether the trigger may tombstone rows."""
    ids = distinct_ids(triggers)
    counts = (
        _expected_keys(inputs, ids)
        .unionByName(_requested_flights(ids), allowMissingColumns=True)
        .groupBy(*REQUEST_KEY, "flight_id")
        .agg(F.count("date").alias("n_expected"))
    )
    return join_lookup(filter_accepted(triggers), counts, REQUEST_KEY).select(
        "seq",
        "flight_id",
        (F.col(ID_TYPE) != IMPORT).alias("perform_deletions"),
        "n_expected",
    )


def flag_scopes_with_rows(inputs: AttributionInputs, ids: DataFrame) -> DataFrame:
    """Add ``has_rows`` to each id. With no rows, an import refresh is a no-op and a flight is fully tombstoned."""
    non_empty_scopes = (
        delivery_by_request(inputs, ids)
        .select(*REQUEST_KEY, F.lit(True).alias("has_rows"))
        .distinct()
    )
    return ids.join(non_empty_scopes, REQUEST_KEY, "left").fillna({"has_rows": False})


def compute_impact(
    inputs: AttributionInputs, report: DataFrame, ids: DataFrame
) -> DataFrame:
    """Count the rows that each id would add, replace and tombstone if applied in isolation."""
    report_key = ("date", "flight_id", "creative_id", "time_zone")
    owned_rows = report.filter(is_owned())
    stored_counts = owned_rows.groupBy(*report_key).agg(
        F.count_if(~F.col("is_deleted")).alias("n_live")
    )
    expected_counts = (
        _expected_keys(inputs, ids).groupBy(*REQUEST_KEY, *report_key).count()
    )
    per_request = (
        join_null_safe(expected_counts, stored_counts, report_key, "left")
        .groupBy(*REQUEST_KEY)
        .agg(
            (F.max("count") > 1).alias("fails"),
            F.count_if(F.col("n_live").isNull()).alias("n_added"),
            F.count("n_live").alias("n_replaced"),
            total("n_live").alias("n_kept_live"),
        )
    )
    per_flight = (
        exclude_deleted(owned_rows)
        .groupBy("flight_id")
        .agg(F.count("*").alias("n_flight_live"))
    )
    joined = join_lookup(
        ids.join(per_request, REQUEST_KEY, "left").withColumn(
            "flight_id", requested_flight_id()
        ),
        per_flight,
        ["flight_id"],
        "left",
    )
    count_exprs = {
        "n_added": F.col("n_added"),
        "n_replaced": F.col("n_replaced"),
        "n_tombstoned": F.when(F.col(ID_TYPE) == IMPORT, 0).otherwise(
            F.col("n_flight_live") - F.col("n_kept_live")
        ),
    }
    effective_counts = [
        F.when(F.col("fails"), 0).otherwise(expr).alias(name)
        for name, expr in count_exprs.items()
    ]
    return (
        joined.fillna(0).fillna(False).select(*REQUEST_KEY, "fails", *effective_counts)
    )


def find_independent_groups(
    inputs: AttributionInputs, triggers: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Split triggers into groups that share no flights and can be applied in parallel.

    Groups are the connected components of a graph of flights. Each id links its flights to the one
    with the minimum ``flight_id``, so duplicate requests and hot flights add no edges.
    """
    ids = distinct_ids(triggers)
    import_flights = delivery_by_request(inputs, filter_by_id_type(ids, IMPORT)).select(
        *REQUEST_KEY, extract_flight_id().alias("flight_id")
    )
    affected_flights = scratch.save(
        import_flights.distinct().unionByName(_requested_flights(ids))
    )
    min_flights = affected_flights.groupBy(*REQUEST_KEY).agg(
        F.min("flight_id").alias("node")
    )
    components = connected_components(
        join_lookup(affected_flights, min_flights, REQUEST_KEY).select(
            "node", "flight_id"
        ),
        scratch,
    )
    trigger_components = join_lookup(
        filter_accepted(triggers),
        join_lookup(min_flights, components, ["node"]),
        REQUEST_KEY,
    ).select("seq", "component")
    group_stats = (
        trigger_components.unionByName(components, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("seq").alias("group_seq"),
            F.count("seq").alias("n_requests"),
            F.count("node").alias("n_flights"),
        )
    )
    return join_lookup(
        trigger_components, group_stats, ["component"], salt_by=["seq"]
    ).drop("component")


def mapping_spans(maps: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the mapped date range per placement for each line item or flight id, including deleted mappings."""
    return (
        maps_in_scope(maps, ids)
        .groupBy(*REQUEST_KEY, "vendor_id")
        .agg(F.min("date_start").alias("min_date"), F.max("date_end").alias("max_date"))
    )


def read_sets(
    inputs: AttributionInputs, ids: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Summarize the facts within each id's placements and date ranges by import, with the id's output row count."""
    ids = scratch.sized(ids.select(REQUEST_KEY))
    spans = scratch.save(mappings.with_placement_id(mapping_spans(inputs.maps, ids)))
    selection = pruning.FactSelection(
        scratch,
        pruning.get_date_spans(spans, first="min_date", last="max_date"),
        imports_in_scope(ids),
    )
    pruned_inputs = pruning.prune_inputs(inputs, selection)
    mapped_facts = join_date_ranges(
        pruned_inputs.facts, spans, ["placement_id"], span=("min_date", "max_date")
    )
    expected_counts = count_rows_by_request(
        attribute_for(pruned_inputs, ids, scratch), ids
    )
    per_import = (
        mapped_facts.drop("min_date", "max_date")
        .unionByName(facts_in_scope(pruned_inputs.facts, ids))
        .groupBy(*REQUEST_KEY, "import_record_id")
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.count_distinct("placement_id").alias("n_placements"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )
    return join_lookup(per_import, expected_counts, REQUEST_KEY, "left").fillna(
        {"n_expected": 0}
    )


def import_spans(facts: DataFrame) -> DataFrame:
    """Return the date range and fact count per import and placement."""
    return (
        facts.groupBy("import_record_id", "placement_id")
        .agg(
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
            F.count("*").alias("n_facts"),
        )
        .withColumn("placement_id", F.col("placement_id").cast("string"))
        .withColumnRenamed("placement_id", "vendor_id")
    )


def find_mappings_overlapping_imports(facts: DataFrame, maps: DataFrame) -> DataFrame:
    """Return the active mappings that overlap an import's date range for the same placement.

    An overlapping mapping either starts within the range or is already in effect when it begins. Both cases
    are point-in-range joins, which avoids a cross product of imports and mappings on hot placements.
    """
    spans = import_spans(facts)
    active_maps = mappings.filter_active(maps)
    starting_within = join_date_ranges(
        active_maps,
        spans,
        ["vendor_id"],
        day="date_start",
        span=("min_date", "max_date"),
    )
    starting_before = join_date_ranges(
        spans, active_maps, ["vendor_id"], day="min_date"
    ).filter(F.col("date_start") < F.col("min_date"))
    overlapping = starting_within.filter(
        F.col("date_end") >= F.col("min_date")
    ).unionByName(starting_before)
    return overlapping.select("import_record_id", *MAPS.key)
