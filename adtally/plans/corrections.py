"""Jobs that correct the inputs, then refresh the affected report rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators import late, mappings
from adtally.operators.attribution import PLACEMENT_DAY_KEY, with_import_details
from adtally.operators.pruning import FactSelection, get_date_spans
from adtally.operators.reconcile import upsert
from adtally.plans.refresh import apply_requests, read_validated_inputs
from adtally.schemas import FACTS, FLIGHT, LINE_ITEM, MAPS, REQUESTS, TableSpec
from adtally.session import run_concurrently
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import create_empty_df
from adtally.sources.warehouse import (
    CORRECTED_FACTS,
    EDITED_MAPS,
    RETRACTED_IMPORTS,
    Warehouse,
)

QUARANTINED_FACTS = TableSpec(
    "quarantined_facts", {**FACTS.types, "missing_columns": "string"}
)
RETRACTED_FACTS = replace(
    FACTS, name="retracted_facts", key=(*FACTS.key, "import_record_id")
)

# Status the loader records for an aborted run.
FAILED = "FAILED"


def load_late_facts(warehouse: Warehouse, late_facts: DataFrame) -> None:
    """Upsert late-arriving and corrected facts. Rows missing a required value go to ``quarantined_facts``.

    Valid rows are written in full to the warehouse's fact corrections table. Source facts are not read or rewritten.
    """
    valid_facts = late.filter_complete_rows(late_facts)
    corrections_table = warehouse.table(CORRECTED_FACTS)
    run_concurrently(
        warehouse.spark,
        lambda: corrections_table.update(
            lambda existing: late.deduplicate_facts(existing.unionByName(valid_facts)),
            near=valid_facts,
        ),
        lambda: warehouse.table(QUARANTINED_FACTS).replace(
            late.filter_incomplete_rows(late_facts)
        ),
    )


def _refresh_affected_flights(
    warehouse: Warehouse, facts: DataFrame, as_of: datetime
) -> DataFrame:
    """Refresh every flight with an active mapping that covers any of the facts, and return the rejected requests."""
    placement_days = facts.select(*PLACEMENT_DAY_KEY).distinct()
    flights = (
        mappings.with_covering_flights(placement_days, warehouse.read(MAPS))
        .select("flight_id")
        .distinct()
    )
    # Refreshes of different flights are independent, so they can share the same seq.
    requests = flights.select(F.lit(0).cast("bigint"), F.lit(FLIGHT), "flight_id").toDF(
        *REQUESTS.columns
    )
    with ScratchDir(warehouse.spark) as scratch:
        return apply_requests(warehouse, scratch.save(requests), as_of)


def restate(warehouse: Warehouse, late_facts: DataFrame, as_of: datetime) -> DataFrame:
    """Load late-arriving facts and refresh every flight mapped to them, with no lookback limit.

    Returns the flights that could not be refreshed, as rejected requests.
    """
    read_validated_inputs(warehouse)
    load_late_facts(warehouse, late_facts)
    return _refresh_affected_flights(
        warehouse, late.filter_complete_rows(late_facts), as_of
    )


def load_map_edits(warehouse: Warehouse, edits: DataFrame) -> None:
    """Upsert mapping edits into the warehouse's edited mappings table, without refreshing the report."""
    warehouse.table(EDITED_MAPS).update(
        lambda existing: mappings.apply_edits(existing, edits), near=edits
    )


def apply_map_edits(
    warehouse: Warehouse, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Upsert mapping edits, then refresh each edited line item in ``edit_id`` order."""
    read_validated_inputs(warehouse)
    load_map_edits(warehouse, edits)
    requests = edits.select("edit_id", F.lit(LINE_ITEM), "li_code").toDF(
        *REQUESTS.columns
    )
    return apply_requests(warehouse, requests, as_of)


def find_failed_imports(import_log: DataFrame) -> DataFrame:
    """Return the ``import_record_id`` of each import logged as failed, regardless of vendor."""
    return import_log.filter(F.col("status") == FAILED).select(
        F.col("id").alias("import_record_id")
    )


def retract_imports(
    warehouse: Warehouse, imports: DataFrame, as_of: datetime
) -> DataFrame:
    """Move the facts of the given imports to ``retracted_facts`` and refresh the affected flights.

    Each step is idempotent and the flights are derived from ``retracted_facts``, so an interrupted run
    is safe to retry. Returns the flights that could not be refreshed, as rejected requests.
    """
    read_validated_inputs(warehouse)
    retracted_table = warehouse.table(RETRACTED_FACTS)
    with ScratchDir(warehouse.spark) as scratch:
        import_ids = scratch.save(
            imports.select("import_record_id").dropna().distinct()
        )
        selection = FactSelection(
            scratch, get_date_spans(create_empty_df(warehouse.spark, FACTS)), import_ids
        )
        facts_to_retract = scratch.save(
            with_import_details(
                selection.facts(warehouse.facts_near(selection)),
                import_ids,
                "left_semi",
            )
        )
        retracted_table.update(
            lambda existing: upsert(existing, facts_to_retract, RETRACTED_FACTS.key),
            near=import_ids,
        )
        warehouse.table(RETRACTED_IMPORTS).update(
            lambda existing: existing.union(import_ids).distinct()
        )
        return _refresh_affected_flights(
            warehouse,
            with_import_details(
                retracted_table.read(near=import_ids), import_ids, "left_semi"
            ),
            as_of,
        )
