"""Consistency checks across the import log, import metadata and loaded facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.functions.times import month_start, parse_report_date
from adtally.operators.joins import join_lookup
from adtally.schemas import PROVIDER


def _aggregate_import_days(facts: DataFrame) -> DataFrame:
    return facts.groupBy("import_record_id", "date").agg(
        F.count("*").alias("n_facts"), total("impressions").alias("impressions")
    )


def check_log(
    import_log: DataFrame, metadata: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile the import log, metadata and facts, returning a verdict for every import id in any of them."""
    log_entries = import_log.select(
        F.col("id").alias("import_record_id"),
        "vendor",
        "status",
        F.lit(True).alias("logged"),
    )
    metadata_counts = metadata.groupBy("import_record_id").agg(
        F.count("*").alias("n_metadata")
    )
    fact_counts = facts.groupBy("import_record_id").agg(F.count("*").alias("n_facts"))
    n_metadata = F.col("n_metadata")
    n_facts = F.col("n_facts")
    is_other_vendor = ~F.col("vendor").eqNullSafe(PROVIDER)
    verdict = (
        F.when(F.col("logged").isNull(), "unlogged")
        .when(is_other_vendor & (n_metadata + n_facts == 0), "other_vendor")
        .when(is_other_vendor, "wrong_vendor")
        .when(~F.col("status").eqNullSafe("COMPLETE"), "not_complete")
        .when(n_metadata == 0, "no_metadata")
        .when(n_metadata > 1, "repeated_metadata")
        .when(n_facts == 0, "no_facts")
        .otherwise("ok")
    )
    all_imports = log_entries.join(metadata_counts, "import_record_id", "full").join(
        fact_counts, "import_record_id", "full"
    )
    return (
        all_imports.fillna(0, ["n_metadata", "n_facts"])
        .withColumn("verdict", verdict)
        .drop("logged")
    )


def check_windows(metadata: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each import's facts that are dated before or after its declared reporting window."""
    report_windows = metadata.select(
        "import_record_id",
        parse_report_date("start_date").alias("window_start"),
        parse_report_date("end_date").alias("window_end"),
    ).distinct()

    def count_out_of_range(bound_col: str, is_out_of_range: Column) -> Column:
        return F.when(
            F.col(bound_col).isNotNull(),
            total(F.when(is_out_of_range, F.col("n_facts"))),
        )

    return (
        join_lookup(
            report_windows, _aggregate_import_days(facts), ["import_record_id"], "left"
        )
        .groupBy(report_windows.columns)
        .agg(
            total("n_facts").alias("n_facts"),
            count_out_of_range(
                "window_start", F.col("date") < F.col("window_start")
            ).alias("n_before"),
            count_out_of_range("window_end", F.col("date") > F.col("window_end")).alias(
                "n_after"
            ),
        )
    )


def compute_lag_distribution(facts: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the monthly distribution of days from delivery to load, with the cumulative share of facts loaded."""
    load_dates = (
        metadata.groupBy("import_record_id")
        .agg(F.min("imported_at").cast("date").alias("load_day"))
        .dropna()
    )
    month_window = Window.partitionBy("month_start")
    return (
        _aggregate_import_days(facts)
        .join(load_dates, "import_record_id")
        .groupBy(month_start(), F.datediff("load_day", "date").alias("lag_days"))
        .agg(
            F.sum("n_facts").alias("n_facts"), F.sum("impressions").alias("impressions")
        )
        .withColumn(
            "share_loaded",
            F.sum("n_facts").over(month_window.orderBy("lag_days"))
            / F.sum("n_facts").over(month_window),
        )
    )
