"""Merge inclusive date or timestamp ranges and expand them to calendar days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.joins import join_lookup


def merge_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str] = (),
    start: str = "date_start",
    end: str = "date_end",
    max_gap: int | timedelta = 1,
) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges (gaps and islands), summing ``sum_columns``.

    A range extends an island if it starts at most ``max_gap`` after the island's end; by default that
    is the next day. Ranges are pre-aggregated by start, so each window partition has at most one row
    per distinct start, regardless of how many ranges the key has.
    """
    sums = [F.sum(name).alias(name) for name in sum_columns]
    per_start = (
        ranges.filter(F.col(start) <= F.col(end))
        .groupBy(*keys, start)
        .agg(F.max(end).alias(end), *sums)
    )
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = F.coalesce(
        F.col(start) > previous_max_end + F.lit(max_gap), F.lit(True)
    )
    return (
        per_start.withColumn("_opens", is_island_start.cast("int"))
        .withColumn(
            "_run",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "_run")
        .agg(F.min(start).alias(start), F.max(end).alias(end), *sums)
        .drop("_run")
    )


def find_gaps(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the gaps between each key's date ranges, as ``gap_start`` and ``gap_end``."""
    next_start = F.lead("date_start").over(
        Window.partitionBy(*keys).orderBy("date_start")
    )
    return (
        merge_ranges(ranges, keys)
        .select(
            *keys,
            F.date_add("date_end", 1).alias("gap_start"),
            F.date_sub(next_start, 1).alias("gap_end"),
        )
        .filter(F.col("gap_end").isNotNull())
    )


def compute_coverage(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's timeline at every range boundary, and count the ranges covering each period as ``n_ranges``."""
    boundaries = F.arrays_zip(
        F.array("date_start", F.date_add("date_end", 1)), F.lit([1, -1])
    )
    window = Window.partitionBy(*keys).orderBy("date_start")
    return (
        ranges.filter(F.col("date_start") <= F.col("date_end"))
        .select(*keys, F.inline(boundaries).alias("date_start", "step"))
        .groupBy(*keys, "date_start")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "date_end": F.lead("date_start").over(window) - 1,
                "n_ranges": F.sum("step").over(window),
            }
        )
        .drop("step")
    )


def expand_to_calendar_days(ranges: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode each ``date_start`` to ``date_end`` range into one row per ``date`` present in the calendar.

    Ranges are clipped to the calendar first, so the calendar's length bounds the cost of an open-ended range.
    """
    first, last = calendar.agg(
        F.min(F.unix_date("report_date")), F.max(F.unix_date("report_date"))
    ).first()
    start = F.unix_date("date_start")
    end = F.unix_date("date_end")
    lower_bound = F.lit(first).cast("int")
    upper_bound = F.lit(last).cast("int")
    return (
        ranges.filter((start <= end) & (start <= upper_bound) & (end >= lower_bound))
        .withColumn(
            "_day",
            F.explode(
                F.sequence(F.greatest(start, lower_bound), F.least(end, upper_bound))
            ),
        )
        .withColumn("date", F.date_from_unix_date("_day"))
        .drop("_day", "date_start", "date_end")
        .join(calendar, F.col("date") == F.col("report_date"), "left_semi")
    )


def with_calendar_rank(
    df: DataFrame, date_column: str, calendar: DataFrame
) -> DataFrame:
    """Replace ``date_column`` with ``rank``, the number of calendar days before that date.

    The number of calendar days in a range is then the difference of two ranks, with no need to explode it.
    """
    bounds = calendar.agg(F.min("report_date"), F.max("report_date")).first()
    first, last = (F.lit(bound).cast("date") for bound in bounds)
    date_spine = calendar.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.sequence(first, last + 1)).alias(date_column)
    )
    preceding_window = Window.orderBy(date_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = date_spine.join(
        calendar, F.col(date_column) == F.col("report_date"), "left"
    )
    ranks = joined.select(
        date_column, F.count("report_date").over(preceding_window).alias("rank")
    )
    clipped = df.withColumn(
        date_column, F.greatest(first, F.least(date_column, last + 1))
    )
    return join_lookup(
        clipped, ranks, [date_column], salt_by=df.drop(date_column).columns
    ).drop(date_column)


def fill_missing_days(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row with null values for each missing day between a key's first and last ``date``."""
    next_date = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    spans = daily.withColumn(
        "_until", F.coalesce(F.date_sub(next_date, 1), F.col("date"))
    )
    days = spans.withColumn("_day", F.explode(F.sequence("date", "_until")))
    value_columns = [name for name in daily.columns if name not in (*keys, "date")]
    return days.select(
        *keys,
        F.col("_day").alias("date"),
        *(
            F.when(F.col("_day") == F.col("date"), F.col(name)).alias(name)
            for name in value_columns
        ),
    )
