"""Scoped refreshes: recompute selected line items, flights or imports and update the stored report."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adtally.operators import feed, mappings, pruning
from adtally.operators.attribution import AttributionInputs
from adtally.operators.reconcile import Changes, compute_net_changes
from adtally.operators.scopes import (
    attribute_for,
    find_colliding_scopes,
    flag_collisions,
)
from adtally.operators.triggers import (
    distinct_ids,
    filter_rejected,
    skip_after_first_error,
    validate,
)
from adtally.schemas import (
    FLIGHT,
    ID,
    ID_TYPE,
    IMPORT,
    LINE_ITEM,
    REPORT,
    REQUESTS,
    TableSpec,
)
from adtally.session import run_concurrently
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Epoch, Table
from adtally.sources.warehouse import Warehouse

REJECTED_REQUESTS = TableSpec(
    "rejected_requests", {**REQUESTS.types, "reason": "string"}
)
REQUEST_CHANGES = TableSpec("request_changes", {"seq": "bigint", **feed.CHANGE_TYPES})

type Ids = str | int | Iterable[str | int]


@dataclass(frozen=True)
class Refresh:
    """Triggers with their final ``error`` and the attributed delivery in their scopes, from a single read of the facts."""

    triggers: DataFrame
    attributed: DataFrame
    scratch: ScratchDir

    @classmethod
    def prepare(
        cls,
        inputs: AttributionInputs,
        triggers: DataFrame,
        scratch: ScratchDir,
        stop_on_error: bool = False,
    ) -> Refresh:
        """Determine which triggers to apply. With ``stop_on_error``, skip the rest of a batch after a failed record."""
        ids = scratch.sized(distinct_ids(triggers))
        pruned_inputs = pruning.prune_for_ids(inputs, ids, scratch)
        attributed = scratch.save(
            attribute_for(pruned_inputs, ids, scratch).drop("placement_id")
        )
        colliding_scopes = find_colliding_scopes(
            attributed,
            scratch.sized(mappings.get_shared_flight_codes(pruned_inputs.maps)),
        )
        checked_triggers = flag_collisions(triggers, scratch.sized(colliding_scopes))
        return cls(
            scratch.save(
                skip_after_first_error(checked_triggers)
                if stop_on_error
                else checked_triggers
            ),
            attributed,
            scratch,
        )

    def changes(self, as_of: datetime) -> Changes:
        changes = compute_net_changes(
            self.attributed, self.triggers, as_of, self.scratch
        )
        return replace(changes, writes=self.scratch.save(changes.writes))

    def feed(
        self,
        report: Table,
        changes: Changes,
        changes_to_rewind: DataFrame | None = None,
    ) -> DataFrame:
        """Return each trigger's inserts and tombstones, starting from the report state before ``changes_to_rewind``."""
        flights = self.scratch.sized(changes.flights().distinct())
        key_counts = feed.count_rows_by_key(report.read(near=flights), flights)
        key_counts = (
            key_counts
            if changes_to_rewind is None
            else feed.rewind_key_counts(key_counts, changes_to_rewind)
        )
        return feed.compute_trigger_changes(
            self.attributed, self.triggers, key_counts, changes.as_of, self.scratch
        )


def read_validated_inputs(warehouse: Warehouse) -> AttributionInputs:
    """Read the refresh inputs. Raises ``SchemaError`` before any write if they or the report have an invalid schema."""
    warehouse.read(REPORT)
    return warehouse.inputs()


def publish_changes(
    warehouse: Warehouse, changes: Changes, epoch: Epoch | None = None
) -> None:
    """Publish all changes atomically, rewriting only the buckets of the affected flights."""
    warehouse.table(REPORT).update(
        changes.tombstone, near=changes.flights(), epoch=epoch, fresh=changes.writes
    )


def apply_requests(
    warehouse: Warehouse, requests: DataFrame, as_of: datetime, publish: bool = False
) -> DataFrame:
    """Apply requests (unique ``seq``, type and id) to the stored report, as if run sequentially in ``seq`` order.

    Requests that are malformed or would produce duplicate report keys are not applied. They
    are returned with their reason, and published as ``rejected_requests``. With ``publish``,
    each request's inserts and tombstones are appended to the ``request_changes`` log, one entry per run.
    """
    report = warehouse.table(REPORT)
    rejected_table = warehouse.table(REJECTED_REQUESTS)

    def write_changes(refresh: Refresh) -> None:
        changes = refresh.changes(as_of)
        epoch = report.next_epoch("requests")
        if publish:
            warehouse.log(REQUEST_CHANGES).append(refresh.feed(report, changes), epoch)
        publish_changes(warehouse, changes, epoch)

    with ScratchDir(warehouse.spark) as scratch:
        prepared = Refresh.prepare(
            read_validated_inputs(warehouse), validate(requests), scratch
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_changes(prepared),
            lambda: rejected_table.replace(filter_rejected(prepared.triggers)),
        )
    return rejected_table.read()


def build_requests(spark: SparkSession, id_type: str, ids: Ids) -> DataFrame:
    """Build a request DataFrame from one or more ids, preserving their order."""
    values = [str(ids)] if isinstance(ids, str | int) else [str(value) for value in ids]
    columns = {
        "seq": pa.array(range(len(values)), pa.int64()),
        ID_TYPE: pa.array([id_type] * len(values), pa.string()),
        ID: pa.array(values, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def refresh_line_items(
    warehouse: Warehouse, li_codes: Ids, as_of: datetime
) -> DataFrame:
    """Recompute line items and tombstone the other rows of their flights.

    A code with a mistyped prefix produces no rows, so its entire flight is tombstoned.
    """
    return apply_requests(
        warehouse, build_requests(warehouse.spark, LINE_ITEM, li_codes), as_of
    )


def refresh_flights(
    warehouse: Warehouse, flight_ids: Ids, as_of: datetime
) -> DataFrame:
    """Recompute flights, regardless of line item prefix, and tombstone their stale rows."""
    return apply_requests(
        warehouse, build_requests(warehouse.spark, FLIGHT, flight_ids), as_of
    )


def refresh_imports(
    warehouse: Warehouse, import_ids: Ids, as_of: datetime
) -> DataFrame:
    """Upsert report rows aggregated from each import's own facts, without tombstoning any rows.

    A row with contributions from several imports holds a partial sum until its flight is refreshed.
    """
    return apply_requests(
        warehouse, build_requests(warehouse.spark, IMPORT, import_ids), as_of
    )
