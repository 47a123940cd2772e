"""Prune the inputs to the requested scopes, so that a small refresh does not shuffle large tables.

Pruning never changes a scope's result, and may keep more rows than needed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators import mappings
from adtally.operators.attribution import AttributionInputs, aggregate_import_days
from adtally.operators.scopes import imports_in_scope, maps_in_scope
from adtally.session import fits_broadcast
from adtally.sources.scratch import ScratchDir

# Maximum number of distinct ids in a predicate pushed down to Parquet or the database.
MAX_PUSHED_IDS = 1000

# Maximum number of ids to broadcast for filtering facts before any shuffle. Above this limit the
# extra facts are kept, and the scopes are applied after aggregation.
MAX_BROADCAST_IDS = 2_000_000


def get_date_spans(
    df: DataFrame, *extra_keys: str, first: str = "date", last: str = "date"
) -> DataFrame:
    """Return each placement's ``min_date`` and ``max_date``."""
    return df.groupBy("placement_id", *extra_keys).agg(
        F.min(first).alias("min_date"), F.max(last).alias("max_date")
    )


def build_pushdown_filter(ids: DataFrame) -> Column:
    """Build a pushdown predicate matching at least the distinct integer ids in a single-column DataFrame."""
    values = [row[0] for row in ids.limit(MAX_PUSHED_IDS + 1).collect()]
    if not values or len(values) > MAX_PUSHED_IDS:
        return F.lit(bool(values))
    return F.expr(
        f"{ids.columns[0]} IN ({', '.join(f'{value:d}' for value in sorted(values))})"
    )


def _requested_column_name(column: str) -> str:
    return f"wanted_{column}"


class FactSelection:
    """The facts required by a set of scopes: those within the placement date ``spans``, plus all from ``imports``."""

    def __init__(
        self, scratch: ScratchDir, spans: DataFrame, imports: DataFrame | None = None
    ):
        criteria = spans.withColumn("import_record_id", F.lit(None).cast("bigint"))
        criteria = (
            criteria
            if imports is None
            else criteria.unionByName(imports, allowMissingColumns=True)
        )
        self.scratch = scratch
        # Save with prefixed names: a subquery would resolve an outer reference to its own file's same-named column.
        self._ids = scratch.save(
            criteria.toDF(*map(_requested_column_name, criteria.columns))
        )
        id_columns = ("placement_id", "import_record_id")
        summary = self._ids.toDF(*criteria.columns).agg(
            F.min("min_date"), F.max("max_date"), *map(F.count, id_columns)
        )
        self._first, self._last, *counts = summary.first()
        self._counts = dict(zip(id_columns, counts, strict=True))
        self._pushed = {column: self._pushable(column) for column in id_columns}

    def facts(self, facts: DataFrame) -> DataFrame:
        """Return a superset of the selected facts."""
        pushdown_filter = (
            self._pushed_spans("date", "date") | self._pushed["import_record_id"]
        )
        return facts.filter(pushdown_filter).filter(
            self._in_spans("date", "date") | self._among("import_record_id")
        )

    def overlapping(self, spans: DataFrame) -> DataFrame:
        """Return a superset of the placement spans that overlap a selected span."""
        return spans.filter(self._pushed_spans("min_date", "max_date")).filter(
            self._in_spans("min_date", "max_date")
        )

    def of_imports(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows from the selected imports."""
        return df.filter(self._pushed["import_record_id"]).filter(
            self._among("import_record_id")
        )

    def as_spans(self, facts: DataFrame) -> FactSelection:
        """Return a selection covering this one, with imports replaced by their placement date spans in ``facts``."""
        if not self._counts["import_record_id"]:
            return self
        spans = get_date_spans(self.of_imports(facts)).unionByName(
            self._having("placement_id").drop("import_record_id")
        )
        return FactSelection(
            self.scratch, get_date_spans(spans, first="min_date", last="max_date")
        )

    def _having(self, column: str) -> DataFrame:
        names = ("placement_id", "import_record_id", "min_date", "max_date")
        return (
            self._ids.select(*map(_requested_column_name, names))
            .toDF(*names)
            .filter(F.isnotnull(column))
        )

    def _pushable(self, column: str) -> Column:
        count = self._counts[column]
        return (
            build_pushdown_filter(self._having(column).select(column))
            if 0 < count <= MAX_PUSHED_IDS
            else F.lit(count > 0)
        )

    def _pushed_spans(self, first: str, last: str) -> Column:
        earliest, latest = (
            F.lit(day).cast("date") for day in (self._first, self._last)
        )
        return (
            self._pushed["placement_id"]
            & (F.col(first) <= latest)
            & (F.col(last) >= earliest)
        )

    def _among(self, column: str, extra_condition: Column | bool = True) -> Column:
        if not 0 < self._counts[column] <= MAX_BROADCAST_IDS:
            return F.lit(self._counts[column] > 0)
        requested_id = F.col(_requested_column_name(column))
        return (
            F.broadcast(self._ids.filter(requested_id.isNotNull()))
            .filter((requested_id == F.col(column).outer()) & extra_condition)
            .exists()
        )

    def _in_spans(self, first: str, last: str) -> Column:
        earliest = F.col(_requested_column_name("min_date"))
        latest = F.col(_requested_column_name("max_date"))
        return self._among(
            "placement_id",
            (F.col(first).outer() <= latest) & (F.col(last).outer() >= earliest),
        )


def _get_mapped_spans(maps: DataFrame) -> DataFrame:
    return get_date_spans(
        mappings.with_placement_id(maps), first="date_start", last="date_end"
    )


def prune_inputs(
    inputs: AttributionInputs, selection: FactSelection
) -> AttributionInputs:
    """Aggregate the selected facts, and prune the metadata, mappings and conflicts to match."""

    def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(keys), keys.columns, "left_semi")
            if fits_broadcast(keys)
            else df
        )

    save = selection.scratch.save
    facts = save(
        aggregate_import_days(
            selection.facts(
                inputs.facts_near(selection) if inputs.facts_near else inputs.facts
            )
        )
    )
    metadata = prune_by_keys(
        inputs.metadata, facts.select("import_record_id").distinct()
    )
    maps = save(
        prune_by_keys(
            inputs.maps,
            facts.select(
                F.col("placement_id").cast("string").alias("vendor_id")
            ).distinct(),
        )
    )
    return AttributionInputs(
        facts,
        metadata,
        maps,
        prune_by_keys(inputs.conflicts, maps.select("li_code")),
        inputs.calendar,
    )


def build_fact_selection(
    maps: DataFrame, ids: DataFrame, scratch: ScratchDir
) -> FactSelection:
    """Build the fact selection for the scopes of the distinct ``ids``."""
    return FactSelection(
        scratch,
        _get_mapped_spans(maps_in_scope(mappings.filter_active(maps), ids)),
        imports_in_scope(ids),
    )


def prune_for_ids(
    inputs: AttributionInputs, ids: DataFrame, scratch: ScratchDir
) -> AttributionInputs:
    """Prune the inputs, keeping everything required by the scopes of the distinct ``ids``."""
    return prune_inputs(inputs, build_fact_selection(inputs.maps, ids, scratch))


def prune_for_shared_flights(
    inputs: AttributionInputs, scratch: ScratchDir
) -> AttributionInputs:
    """Prune the inputs to what flights with multiple codes require; only those flights can have key collisions."""
    maps = mappings.filter_to_shared_flights(inputs.maps, inputs.maps)
    return prune_inputs(
        replace(inputs, maps=maps),
        FactSelection(scratch, _get_mapped_spans(mappings.filter_active(maps))),
    )
