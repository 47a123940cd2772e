"""Delivery totals aggregated directly from a fact stream, independently of refresh triggers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.ids import extract_flight_id
from adtally.functions.measures import sum_measures
from adtally.operators import late
from adtally.operators.attribution import (
    FACT_COLUMNS,
    AttributionInputs,
    attribute_delivery,
    creative_id,
    aggregate_line_item_days,
)
from adtally.operators.joins import join_lookup
from adtally.operators.pruning import FactSelection, get_date_spans
from adtally.plans.corrections import QUARANTINED_FACTS
from adtally.schemas import FACTS, MEASURES, PROVIDER, REPORT, TableSpec
from adtally.session import run_concurrently
from adtally.sources.scratch import ScratchDir
from adtally.sources.tables import Epoch
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import Progress, for_each_epoch, start_table_merge

RUNNING_REPORT = replace(
    REPORT,
    name="running_delivery",
    types={
        name: dtype
        for name, dtype in REPORT.types.items()
        if name in (*REPORT.key, *MEASURES)
    }
    | {"li_code": "string"},
    key=(*REPORT.key, "li_code"),
    day_by="date",
)
CORRECTIONS = TableSpec(
    "fact_corrections",
    {name: FACTS.types[name] for name in (*FACTS.key, *late.PRECEDENCE_COLUMNS)},
    key=FACTS.key,
    bucket_by="placement_id",
)
QUARANTINED_CORRECTIONS = replace(QUARANTINED_FACTS, name="quarantined_corrections")
CORRECTED_TOTALS = TableSpec(
    "corrected_placement_days",
    {
        "placement_id": "bigint",
        "date": "date",
        "n_facts": "bigint",
        "impressions": "bigint",
        "clicks": "bigint",
    },
    key=("placement_id", "date"),
    bucket_by="placement_id",
)


def start_running_report(
    facts: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Attribute incoming facts and add them to the totals in ``running_delivery``.

    Facts can arrive arbitrarily late, so the totals are stored in the table rather than in executor state.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        inputs = AttributionInputs.load(
            lambda spec: batch_df if spec is FACTS else warehouse.read(spec)
        )
        dimensions = {
            "flight_id": extract_flight_id(),
            "creative_id": creative_id(),
            "provider": F.lit(PROVIDER),
        }
        return (
            aggregate_line_item_days(attribute_delivery(inputs))
            .withColumns(dimensions)
            .select(RUNNING_REPORT.columns)
        )

    def merge_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
        return stored.unionByName(new).groupBy(*RUNNING_REPORT.key).agg(*sum_measures())

    return start_table_merge(
        facts.select(*FACT_COLUMNS),
        progress,
        warehouse.table(RUNNING_REPORT),
        merge_totals,
        aggregate_batch,
    )


def compute_corrected_totals(
    facts: DataFrame, corrections: DataFrame, placement_days: DataFrame
) -> DataFrame:
    """Aggregate the given placement days using the highest-precedence version of each fact."""
    versions = facts.select(CORRECTIONS.columns).unionByName(corrections)
    deduplicated = late.deduplicate_facts(
        join_lookup(
            versions,
            placement_days,
            CORRECTED_TOTALS.key,
            "left_semi",
            salt_by=["ad_id"],
        )
    )
    return deduplicated.groupBy(*CORRECTED_TOTALS.key).agg(
        F.count("*").alias("n_facts"), *sum_measures()
    )


def start_corrections(
    late_facts: DataFrame, warehouse: Warehouse, progress: Progress
) -> StreamingQuery:
    """Update ``corrected_placement_days`` as new versions of facts supersede older ones.

    ``fact_corrections`` stores the highest-precedence version seen of each corrected fact, so arrival
    order does not matter. Incomplete rows are appended to the ``quarantined_corrections`` log.
    """
    corrections = warehouse.table(CORRECTIONS)
    totals = warehouse.table(CORRECTED_TOTALS)

    def process_batch(batch_df: DataFrame, epoch: Epoch, scratch: ScratchDir) -> None:
        valid_df = late.filter_complete_rows(batch_df).select(CORRECTIONS.columns)
        placement_days, *_ = run_concurrently(
            warehouse.spark,
            lambda: scratch.save(valid_df.select(*CORRECTED_TOTALS.key).distinct()),
            lambda: corrections.update(
                lambda stored: late.deduplicate_facts(stored.unionByName(valid_df)),
                near=valid_df,
                epoch=epoch,
            ),
            lambda: warehouse.log(QUARANTINED_CORRECTIONS).append(
                late.filter_incomplete_rows(batch_df), epoch
            ),
        )
        selection = FactSelection(scratch, get_date_spans(placement_days))
        updated_totals = compute_corrected_totals(
            selection.facts(warehouse.facts_near(selection)),
            corrections.read(near=placement_days),
            placement_days,
        )
        totals.update(
            lambda stored: stored.join(
                placement_days, list(CORRECTED_TOTALS.key), "left_anti"
            ).unionByName(updated_totals),
            near=placement_days,
            epoch=epoch,
        )

    return for_each_epoch(late_facts, progress, process_batch)
