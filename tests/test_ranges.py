"""Property-based tests comparing date range operations with equivalent operations on sets of dates."""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.operators.conflicts import build_conflict_timeline
from adtally.operators.ranges import compute_coverage, find_gaps, merge_ranges
from adtally.schemas import CONFLICTS
from tests.builders import conflict, day, make_df

CODE_STRATEGY = st.sampled_from([*"abcdef", None])
DAY_STRATEGY = st.none() | st.integers(1, 25).map(day)
CONFLICTS_STRATEGY = st.lists(
    st.builds(conflict, CODE_STRATEGY, CODE_STRATEGY, DAY_STRATEGY, DAY_STRATEGY),
    min_size=30,
    max_size=60,
)
ALL_DAYS = [day(n) for n in range(-1, 28)]
ONE_DAY = timedelta(1)

few_examples = settings(max_examples=6, deadline=None, database=None)


def days_in_range(start, end):
    return [
        date for date in ALL_DAYS if None not in (start, end) and start <= date <= end
    ]


def count_covered_days(rows, start_col="date_start", end_col="date_end"):
    return Counter(
        (row["li_code"], date)
        for row in rows
        for date in days_in_range(row[start_col], row[end_col])
    )


@few_examples
@given(CONFLICTS_STRATEGY)
def test_merged_ranges_and_gaps_cover_each_day_exactly_once(spark, rows):
    ranges_df = make_df(spark, CONFLICTS, rows)
    covered = set(count_covered_days(rows))
    merged_ranges = merge_ranges(ranges_df, ["li_code"]).collect()
    assert count_covered_days(merged_ranges) == Counter(covered)
    assert not any(
        (row.li_code, row.date_end + ONE_DAY) in covered for row in merged_ranges
    )

    spanned = {
        (code, date)
        for code, start in covered
        for other_code, end in covered
        if other_code == code
        for date in days_in_range(start, end)
    }
    assert count_covered_days(
        find_gaps(ranges_df, ["li_code"]).collect(), "gap_start", "gap_end"
    ) == Counter(spanned - covered)


@few_examples
@given(CONFLICTS_STRATEGY)
def test_coverage_counts_overlapping_ranges_per_day(spark, rows):
    periods = compute_coverage(make_df(spark, CONFLICTS, rows), ["li_code"]).collect()
    assert count_covered_days(
        [period for period in periods for _ in range(period.n_ranges)]
    ) == count_covered_days(rows)


@few_examples
@given(CONFLICTS_STRATEGY)
def test_conflict_timeline_assigns_one_expected_outcome_per_day(spark, rows):
    # Give line items "a" and "b" only within-flight conflicts to exercise the fallback outcome.
    rows = [
        row | {"li_code_2": row["li_code"]} if row["li_code"] in ("a", "b") else row
        for row in rows
    ]
    periods = build_conflict_timeline(make_df(spark, CONFLICTS, rows)).collect()
    for code in {row["li_code"] for row in rows} - {None}:
        li_conflicts = [row for row in rows if row["li_code"] == code]
        within_flight_outcome = (
            "vetoed"
            if {row["li_code_2"] for row in li_conflicts} - {code, None}
            else "fallback"
        )
        for date in ALL_DAYS:
            conflicting_codes = [
                row["li_code_2"]
                for row in li_conflicts
                if date in days_in_range(row["date_start"], row["date_end"])
            ]
            outcomes = [
                outcome
                for li_code, start, end, outcome in periods
                if li_code == code and (start or date) <= date <= (end or date)
            ]
            assert outcomes == [
                (
                    within_flight_outcome
                    if code in conflicting_codes
                    else "conflict" if conflicting_codes else "creative"
                )
            ]
