"""Maintenance jobs for the input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.schemas import CALENDAR, FACTS, SOURCE_TABLES, TableSpec
from adtally.session import run_concurrently
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse


def count_nulls(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the row count and null count for each column of a table in a single scan."""
    counts_df = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, spec.columns)).alias("filled"),
    )
    non_null_counts = F.inline(F.arrays_zip(F.lit(spec.columns), "filled")).alias(
        "column_name", "n_filled"
    )
    return counts_df.select("n_rows", non_null_counts).select(
        F.lit(spec.name).alias("table_name"),
        "column_name",
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_nulls"),
    )


def take_snapshot(warehouse: Warehouse) -> DataFrame:
    """Copy the source tables into the warehouse, replacing the previous snapshot.

    All schemas are validated before anything is written. The snapshot includes the warehouse's corrections.
    Facts are bucketed by import and indexed, and the report is bucketed by flight. Returns the row and
    null counts of the copied tables.
    """
    source = warehouse.source

    def snapshot_table(spec: TableSpec) -> DataFrame:
        warehouse.table(spec).replace(warehouse.amended(spec, source.read(spec)))
        if spec is FACTS:
            warehouse.index_facts()
        return count_nulls(warehouse.read(spec), spec)

    run_concurrently(
        warehouse.spark, *(partial(source.check, spec) for spec in SOURCE_TABLES)
    )
    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark, *(partial(snapshot_table, spec) for spec in SOURCE_TABLES)
        ),
    )


def build_date_spine(
    calendar_df: DataFrame, facts_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return one row per day across the combined date range of both tables, with ``added`` and ``n_facts``."""
    existing_dates_df = scratch.save(
        facts_df.select(
            F.col("date").alias("report_date"), F.lit(True).alias("is_fact")
        )
        .union(calendar_df.select("report_date", F.lit(False)))
        .groupBy("report_date")
        .agg(F.min("is_fact").alias("added"), F.count_if("is_fact").alias("n_facts"))
    )
    date_range_df = existing_dates_df.agg(
        F.sequence(F.min("report_date"), F.max("report_date")).alias("days")
    )
    spine_df = date_range_df.select(F.explode("days").alias("report_date"))
    return spine_df.join(existing_dates_df, "report_date", "left").fillna(
        {"added": True, "n_facts": 0}
    )


def complete_calendar(warehouse: Warehouse) -> DataFrame:
    """Backfill missing calendar dates and return the full calendar. Gaps silently drop flight totals."""
    spine_df = build_date_spine(
        warehouse.read(CALENDAR), warehouse.read(FACTS), ScratchDir(warehouse.spark)
    )
    warehouse.table(CALENDAR).replace(spine_df)
    return spine_df
