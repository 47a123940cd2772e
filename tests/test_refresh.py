"""Tests comparing refreshes with hand-computed results and a sequential reference implementation."""

from dataclasses import dataclass, field
from datetime import UTC, timedelta, timezone

import pytest

from adtally.operators import pruning
from adtally.plans import refresh, report
from adtally.schemas import REPORT, REQUESTS
from adtally.sources.warehouse import Warehouse
from tests.builders import (
    EARLIER,
    NOW,
    conflict,
    day,
    fact,
    mapping,
    metadata,
    make_report_row,
    make_requests,
    write_tables,
)
from tests.by_hand import as_tuples, apply_requests_sequentially
from tests.compare import collect_sorted_rows
from tests.messy import generate_messy_tables

# Flight 100 runs creatives 1 and 2 on placements 11 and 12 for three days; flight 200 has one fact row.
FACTS = [
    fact(placement, day(n), 100 * placement + n, n)
    for placement in (11, 12)
    for n in (1, 2, 3)
]
FACTS += [fact(21, day(1), 50, 5)]
MAP_1 = mapping("LI-100", 1, 11, day(1), day(3))
MAP_2 = mapping("LI-100", 2, 12, day(1), day(3))
MAP_3 = mapping("LI-200", 3, 21, day(1), day(3))
CALENDAR = [{"report_date": day(n)} for n in range(1, 31)]
BASE = {
    "raw_delivery": FACTS,
    "import_metadata": [metadata(1)],
    "maps": [MAP_1, MAP_2, MAP_3],
    "calendar": CALENDAR,
}

CREATIVE_1 = [make_report_row(day(n), "100", 1, 1100 + n, n) for n in (1, 2, 3)]
CREATIVE_2 = [make_report_row(day(n), "100", 2, 1200 + n, n) for n in (1, 2, 3)]
FLIGHT_100 = CREATIVE_1 + CREATIVE_2
FLIGHT_200 = [make_report_row(day(1), "200", 3, 50, 5)]
TOTALS = [row | {"creative_id": None} for row in CREATIVE_1]

WITHIN_FLIGHT_CONFLICT = conflict("LI-100", "LI-100", day(1), day(3))
SHARED_PLACEMENT = {
    "maps": [MAP_1, MAP_2 | {"vendor_id": "11"}],
    "alignment_conflicts": [WITHIN_FLIGHT_CONFLICT],
}
SECOND_IMPORT = {
    "raw_delivery": [*FACTS, fact(11, day(1), 9, 1, ad_id=2, import_record_id=2)],
    "import_metadata": [metadata(1), metadata(2)],
}
LINE_ITEM = ("li_code", "LI-100")
FLIGHT = ("flight_id", "100")
IMPORT = ("import_id", "1")


def with_values(rows, **overrides):
    return [row | overrides for row in rows]


def old(rows, **overrides):
    return with_values(rows, updated_at=EARLIER, **overrides)


def tombstoned(rows):
    return with_values(rows, updated_at=NOW, is_deleted=True)


def with_doubled_measures(rows):
    return [
        row | {"impressions": 2 * row["impressions"], "clicks": 2 * row["clicks"]}
        for row in rows
    ]


STALE_ROWS = old(
    [
        make_report_row(day(9), "100", 1, 999, 99),
        make_report_row(day(1), "100", None, 7, 7, time_zone="UTC"),
    ]
)
BACKFILLED = old(CREATIVE_1, provider="other") + old(CREATIVE_2, provider=None)


@dataclass
class Case:
    result: list
    stored: list = field(default_factory=list)
    tables: dict = field(default_factory=dict)
    asked: tuple = (LINE_ITEM,)
    reasons: tuple = ()


CASES = {
    "first load by line item": Case(FLIGHT_100),
    "first load by flight": Case(
        FLIGHT_100 + FLIGHT_200, asked=(FLIGHT, ("flight_id", "200"))
    ),
    "first load by import, whose id is a number": Case(
        FLIGHT_100 + FLIGHT_200, asked=(("import_id", "001"),)
    ),
    "stale rows keep their measures and their repeats": Case(
        FLIGHT_100 + tombstoned(STALE_ROWS * 2) + old(FLIGHT_200),
        old(FLIGHT_100 + FLIGHT_200) + STALE_ROWS * 2,
    ),
    "rows are revived, corrected and added": Case(
        FLIGHT_100, old(CREATIVE_1, is_deleted=True) + old(CREATIVE_2[1:], clicks=0)
    ),
    "deleted and unflagged mappings leave nothing": Case(
        tombstoned(FLIGHT_100),
        old(FLIGHT_100),
        {"maps": [MAP_1 | {"is_deleted": True}, MAP_2 | {"is_deleted": None}]},
    ),
    "an empty import changes nothing": Case(
        old(FLIGHT_100), old(FLIGHT_100), {"maps": []}, (IMPORT,)
    ),
    "other providers survive": Case(BACKFILLED + FLIGHT_100, BACKFILLED),
    "other providers survive a flight without facts": Case(
        BACKFILLED, BACKFILLED, {"raw_delivery": []}
    ),
    "a partnerless conflict withholds everything": Case(
        tombstoned(FLIGHT_100),
        old(FLIGHT_100),
        {"alignment_conflicts": [WITHIN_FLIGHT_CONFLICT | {"li_code_2": None}]},
    ),
    "a shared placement counts once in the flight total": Case(
        TOTALS, [], SHARED_PLACEMENT, (LINE_ITEM, FLIGHT)
    ),
    "an import adds totals beside old creative rows": Case(
        old(FLIGHT_100) + TOTALS, old(FLIGHT_100), SHARED_PLACEMENT, (IMPORT,)
    ),
    "a cross-flight conflict on any date vetoes totals only": Case(
        [CREATIVE_1[2], CREATIVE_2[2]],
        tables={
            "alignment_conflicts": [
                WITHIN_FLIGHT_CONFLICT | {"date_end": day(2)},
                conflict("LI-100", "LI-9", day(20), day(20)),
            ]
        },
    ),
    "being another's partner is no conflict": Case(
        FLIGHT_100,
        tables={"alignment_conflicts": [WITHIN_FLIGHT_CONFLICT | {"li_code": "LI-9"}]},
    ),
    "a day missing from the calendar loses its total": Case(
        TOTALS[1:], tables=SHARED_PLACEMENT | {"calendar": CALENDAR[1:]}
    ),
    "overlapping mappings count twice": Case(
        with_doubled_measures(CREATIVE_1[:1]) + FLIGHT_100[1:],
        tables={"maps": [MAP_1, MAP_2, MAP_1 | {"date_end": day(1)}]},
    ),
    "a second vendor counts again, in totals too": Case(
        with_doubled_measures(TOTALS),
        tables=SHARED_PLACEMENT | {"maps": [MAP_1, MAP_1 | {"vendor": "other"}]},
    ),
    "repeated metadata counts twice": Case(
        with_doubled_measures(FLIGHT_100), tables={"import_metadata": [metadata(1)] * 2}
    ),
    "a vendor id is matched as text": Case(
        CREATIVE_2, tables={"maps": [MAP_1 | {"vendor_id": "011"}, MAP_2]}
    ),
    "the zone is part of the key": Case(
        [
            *FLIGHT_100,
            make_report_row(day(1), "100", 1, 9, 1, time_zone="UTC"),
            *tombstoned(old(TOTALS, time_zone="UTC")),
        ],
        old(TOTALS, time_zone="UTC"),
        SECOND_IMPORT | {"import_metadata": [metadata(1), metadata(2, "UTC")]},
    ),
    "a null zone replaces all its copies": Case(
        with_values(FLIGHT_100, time_zone=None),
        old(FLIGHT_100 * 2, time_zone=None),
        {"import_metadata": [metadata(1, None)]},
    ),
    "an import after its flight leaves a partial sum": Case(
        with_values(CREATIVE_1[:1], impressions=9) + FLIGHT_100[1:],
        [],
        SECOND_IMPORT,
        (FLIGHT, ("import_id", "2")),
    ),
    "a flight after the import restores the total": Case(
        with_values(CREATIVE_1[:1], impressions=1110, clicks=2) + FLIGHT_100[1:],
        tables=SECOND_IMPORT,
        asked=(("import_id", "2"), FLIGHT),
    ),
    "null counts replace stored numbers": Case(
        with_values(FLIGHT_100, impressions=None),
        old(FLIGHT_100),
        {"raw_delivery": with_values(FACTS, impressions=None)},
    ),
    "a wrong prefix tombstones what was just written": Case(
        tombstoned(FLIGHT_100), asked=(LINE_ITEM, ("li_code", "XX-100"))
    ),
    "colliding codes fail their flight and import, and nothing else": Case(
        STALE_ROWS + FLIGHT_200,
        STALE_ROWS,
        {"maps": [MAP_1, MAP_1 | {"li_code": "XX-100"}, MAP_3]},
        (FLIGHT, IMPORT, ("flight_id", "200")),
        ("key_collision", "key_collision"),
    ),
    "ids are data, and bad requests are set aside": Case(
        FLIGHT_100,
        asked=(
            ("import_id", "1 OR 1=1"),
            ("campaign_id", "1"),
            ("li_code", None),
            ("flight_id", "' OR ''='"),
            FLIGHT,
        ),
        reasons=("bad_import_id", "unknown_type", "bad_field"),
    ),
}


def run_refresh(spark, base_dir, tables):
    warehouse = Warehouse.open(
        spark, write_tables(base_dir / "in", **tables), str(base_dir / "out")
    )
    rejected_df = refresh.apply_requests(
        warehouse, warehouse.source.read(REQUESTS), NOW
    )
    return collect_sorted_rows(warehouse.read(REPORT)), tuple(
        row.reason for row in sorted(rejected_df.collect())
    )


@pytest.mark.parametrize("name", CASES)
def test_refresh_produces_expected_report_and_rejections(spark, tmp_path, ahead, name):
    def run_case(name):
        case = CASES[name]
        tables = (
            BASE
            | case.tables
            | {REPORT.name: case.stored, REQUESTS.name: make_requests(*case.asked)}
        )
        return run_refresh(spark, tmp_path / name, tables)

    assert ahead(run_case) == (as_tuples(CASES[name].result), CASES[name].reasons)


@pytest.mark.parametrize("seed", range(2, 8))
def test_batch_refresh_matches_sequential_refresh(spark, tmp_path, ahead, seed):
    rows, _ = ahead(
        lambda seed: run_refresh(
            spark, tmp_path / str(seed), generate_messy_tables(seed)
        )
    )
    assert rows == apply_requests_sequentially(generate_messy_tables(seed))


@pytest.mark.parametrize("limit", ["MAX_PUSHED_IDS", "MAX_BROADCAST_IDS"])
def test_pruning_strategies_produce_same_report(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(pruning, limit, 0)
    tables = generate_messy_tables(3) | {
        REQUESTS.name: make_requests(
            ("li_code", "LI-5"), ("import_id", "6"), ("flight_id", "2")
        )
    }
    assert run_refresh(spark, tmp_path, tables)[0] == apply_requests_sequentially(
        tables
    )


def test_successive_refreshes_update_report_incrementally(spark, tmp_path):
    warehouse = Warehouse.open(
        spark,
        write_tables(tmp_path, **BASE, **{REPORT.name: STALE_ROWS}),
        str(tmp_path / "out"),
    )
    refresh.refresh_imports(warehouse, 1, EARLIER)
    assert collect_sorted_rows(warehouse.read(REPORT)) == as_tuples(
        STALE_ROWS + old(FLIGHT_100 + FLIGHT_200)
    )

    refresh.refresh_line_items(
        warehouse,
        "LI-100",
        NOW.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9))),
    )
    expected = as_tuples(tombstoned(STALE_ROWS) + FLIGHT_100 + old(FLIGHT_200))
    assert collect_sorted_rows(warehouse.read(REPORT)) == expected

    refresh.refresh_flights(warehouse, ["100", "100", "unknown"], NOW)
    assert collect_sorted_rows(warehouse.read(REPORT)) == expected


def test_reconcile_returns_skipped_flights_and_is_idempotent(spark, tmp_path):
    tables = BASE | {
        "maps": [MAP_1, MAP_1 | {"li_code": "XX-100"}, MAP_3],
        REPORT.name: STALE_ROWS,
    }
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, **tables), str(tmp_path / "out")
    )
    for _ in range(2):
        assert collect_sorted_rows(report.reconcile_report(warehouse, NOW)) == [
            ("100", 3)
        ]
        assert collect_sorted_rows(warehouse.read(REPORT)) == as_tuples(
            STALE_ROWS + FLIGHT_200
        )
