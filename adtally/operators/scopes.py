"""Trigger scopes: the delivery that a trigger recomputes for a line item, flight or import.

An import scope contains only that import's facts, so its aggregates are partial when several imports
contribute to one report row. Conflicts and the calendar are never filtered by scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.ids import (
    extract_flight_id,
    requested_import_id,
    canonical_scope_id,
)
from adtally.operators import mappings
from adtally.operators.attribution import (
    LINE_ITEM_DAY_KEY,
    AttributionInputs,
    attribute_delivery,
    aggregate_line_item_days,
    report_columns,
)
from adtally.operators.joins import repartition_by_date_salt, join_lookup
from adtally.operators.triggers import KEY_COLLISION, filter_by_id_type
from adtally.schemas import FLIGHT, ID, ID_TYPE, ID_TYPES, IMPORT, LINE_ITEM
from adtally.sources.scratch import ScratchDir

SCOPE_KEY = (ID_TYPE, "scope_id")


def _explode_scopes(df: DataFrame, *id_types: str) -> DataFrame:
    """Explode each row into one row per id type, with its ``scope_id`` for that type."""
    scope_id_by_type = {
        LINE_ITEM: F.col("li_code"),
        FLIGHT: extract_flight_id(),
        IMPORT: F.col("import_record_id").cast("string"),
    }
    scopes = [
        F.struct(
            F.lit(id_type).alias(ID_TYPE), scope_id_by_type[id_type].alias("scope_id")
        )
        for id_type in id_types
    ]
    return df.select("*", F.inline(F.array(*scopes)))


def _join_by_scope(
    df: DataFrame, ids: DataFrame, id_types: Sequence[str], salt_by: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` to ``ids`` on the scope key. ``ids`` must be distinct."""
    requested_scopes = filter_by_id_type(ids, *id_types).withColumn(
        "scope_id", canonical_scope_id()
    )
    return join_lookup(
        _explode_scopes(df, *id_types), requested_scopes, SCOPE_KEY, salt_by=salt_by
    ).drop("scope_id")


def maps_in_scope(maps: DataFrame, ids: DataFrame) -> DataFrame:
    """Join mappings to the matching line item and flight ids."""
    return _join_by_scope(maps, ids, [LINE_ITEM, FLIGHT])


def facts_in_scope(facts: DataFrame, ids: DataFrame) -> DataFrame:
    """Join facts to the matching import ids."""
    return _join_by_scope(facts, ids, [IMPORT], salt_by=["placement_id", "date"])


def imports_in_scope(ids: DataFrame) -> DataFrame:
    """Return the distinct ``import_record_id`` values requested in ``ids``."""
    return (
        filter_by_id_type(ids, IMPORT)
        .select(requested_import_id().alias("import_record_id"))
        .distinct()
    )


def attribute_for(
    inputs: AttributionInputs, ids: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Return attributed delivery, broken down by requested import.

    All other imports get a null ``import_record_id``. With ``scratch``, the actual size of the
    metadata determines whether the join has to shuffle the facts.
    """
    imports = imports_in_scope(ids).withColumn("requested", F.col("import_record_id"))
    time_zones = join_lookup(
        inputs.metadata, imports, ["import_record_id"], "left"
    ).select(*imports.columns, "report_time_zone")
    tagged_inputs = replace(
        inputs, metadata=scratch.sized(time_zones) if scratch else time_zones
    )
    return attribute_delivery(tagged_inputs, "requested").withColumnRenamed(
        "requested", "import_record_id"
    )


def delivery_by_request(inputs: AttributionInputs, ids: DataFrame) -> DataFrame:
    """Join attributed delivery to ``ids`` on the scope key. ``ids`` must be distinct."""
    return _join_by_scope(attribute_for(inputs, ids), ids, ID_TYPES, salt_by=["date"])


def build_rows_by_request(
    attributed: DataFrame, ids: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate attributed delivery into report rows for each of the distinct ``ids``, keeping the ``ids`` columns."""
    daily_totals = aggregate_line_item_days(
        _join_by_scope(attributed, ids, ID_TYPES, salt_by=["date"]), *ids.columns
    )
    return daily_totals.select(*ids.columns, *report_columns(as_of))


def count_rows_by_request(attributed: DataFrame, ids: DataFrame) -> DataFrame:
    """Count report rows (``n_expected``) for each of the distinct ``ids``, omitting ids with no rows.

    Rows are pre-aggregated per line item and per import, so only the counts are joined to the ids.
    """
    import_rollup_key = F.explode(F.array(F.lit(None), "import_record_id"))
    counts = (
        repartition_by_date_salt(
            attributed.select(*LINE_ITEM_DAY_KEY, "import_record_id"), "li_code"
        )
        .withColumn("import_record_id", import_rollup_key)
        .distinct()
        .groupBy(
            "import_record_id",
            F.when(F.isnull("import_record_id"), F.col("li_code")).alias("li_code"),
        )
        .count()
    )
    return (
        _join_by_scope(counts, ids, ID_TYPES)
        .groupBy(*ids.columns)
        .agg(F.sum("count").alias("n_expected"))
    )


def expected_rows_by_request(
    inputs: AttributionInputs, ids: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the report rows that each of the distinct ``ids`` would write."""
    return build_rows_by_request(
        attribute_for(inputs, ids), ids.select(ID_TYPE, ID), as_of
    )


def find_colliding_scopes(attributed: DataFrame, maps: DataFrame) -> DataFrame:
    """Return the flight and import scopes in which two line items produce the same report key."""
    return (
        _explode_scopes(
            mappings.filter_to_shared_flights(attributed, maps, salt_by=["date"]),
            FLIGHT,
            IMPORT,
        )
        .groupBy(*SCOPE_KEY, "date", "flight_id", "creative_rtb_id", "time_zone")
        .agg((F.min("li_code") != F.max("li_code")).alias("collides"))
        .filter("collides")
        .select(*SCOPE_KEY)
        .distinct()
    )


def flag_collisions(triggers: DataFrame, colliding_scopes: DataFrame) -> DataFrame:
    """Set ``error`` to ``key_collision`` on triggers with a colliding scope, preserving existing errors."""
    collision_errors = colliding_scopes.withColumn("fault", F.lit(KEY_COLLISION))
    flagged = join_lookup(
        triggers.withColumn("scope_id", canonical_scope_id()),
        collision_errors,
        SCOPE_KEY,
        "left",
    )
    return flagged.withColumn("error", F.coalesce("error", "fault")).select(
        triggers.columns
    )
