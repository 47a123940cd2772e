from datetime import date, datetime

from adtally.schemas import PROVIDER, REPORT
from tests.builders import (
    NEW_YORK,
    conflict,
    day,
    fact,
    mapping,
    metadata,
    make_report_row,
)

# Covers every attribution outcome. The calendar omits day 3, import 2 has duplicate metadata and import 3 has none.
OUTCOMES = {
    "raw_delivery": [
        fact(1, day(1), 10, 1),
        fact(1, day(1), None, 2, ad_id=2, import_record_id=2),
        fact(1, day(2), 20, None),
        fact(1, day(3), 30),
        fact(1, day(4), -40),
        fact(2, day(2), 50),
        fact(3, day(2), 60),
        fact(2, day(4), 70, import_record_id=3),
    ],
    "import_metadata": [metadata(1), metadata(2), metadata(2)],
    "maps": [
        mapping("LI-1", 7, 1, day(1), day(4)),
        mapping("LI-1", 8, 1, day(2), day(3)),
        mapping("LI-1", 7, 1, day(2), day(2), vendor="other"),
        mapping("LI-2", 9, 2, day(1), day(4)),
        mapping("LI-3", 9, 3, day(1), day(4), is_deleted=None),
        mapping("LI-3", 9, "03", day(1), day(1)),
    ],
    "alignment_conflicts": [
        *[conflict("LI-1", "LI-1", day(2), day(3))] * 2,
        conflict("LI-1", None, day(4), day(4)),
        conflict("LI-2", "LI-2", day(2), day(2)),
        conflict("LI-2", "LI-1", None, None),
    ],
    "calendar": [{"report_date": day(n)} for n in (1, 2, 4)],
}

OVERLAPS = {
    "maps": [
        mapping("LI-1", 10, 1, day(1), day(5)),
        mapping("LI-1", 9, 1, day(5), day(6)),
        mapping("LI-2", 8, 1, day(2), day(4)),
        mapping("LI-3", 7, 1, day(1), day(9), vendor="other"),
        mapping("LI-4", 6, 1, day(4), day(2)),
        mapping("LI-5", 5, 1, day(1), day(9), is_deleted=True),
        mapping("LI-6", 4, 1, day(7), day(7)),
        mapping("LI-6", 4, 1, day(10), day(11)),
    ],
    "alignment_conflicts": [
        conflict("LI-1", "LI-2", day(4), date(2099, 12, 31)),
        conflict("LI-1", "LI-2", day(4), day(5)),
        conflict("LI-3", "LI-1", day(3), day(3)),
        conflict("LI-3", None, day(1), day(2)),
        conflict("LI-3", "LI-3", day(6), day(5)),
        conflict("LI-3", "LI-3", day(20), day(20)),
        conflict(None, "LI-9", day(1), day(2)),
        conflict("li-8", "LI-7", None, day(2)),
    ],
    "calendar": [{"report_date": day(n)} for n in (1, 2, 4, 5, 6)],
}

STORED_ROWS = [
    make_report_row(day(1), "1", 7, 10, 5),
    make_report_row(day(2), "1", None, 40, 0),
    make_report_row(day(2), "1", 7, None, 0),
    make_report_row(day(2), "1", 8, 6, 0, is_deleted=None),
    make_report_row(day(2), "1", 7, 10, 0, provider="DoubleClick"),
    make_report_row(day(9), "1", 7, 99, 0, provider="DoubleClick"),
    *[make_report_row(day(1), "2", None, 0, 0, time_zone=None)] * 2,
    make_report_row(day(1), "2", None, 0, 0, time_zone=None, is_deleted=True),
    make_report_row(day(1), "2", 9, 0, 0, time_zone=""),
    make_report_row(day(1), "2", 9, 3, 0, provider="other"),
]

CASES = {
    "attribute_delivery": (
        OUTCOMES,
        [
            (1, 1, 1, day(1), "LI-1", 7, PROVIDER, "creative", 10, 1),
            (2, 1, 1, day(1), "LI-1", 7, PROVIDER, "creative", None, 2),
            (1, 1, 1, day(2), "LI-1", 7, PROVIDER, "fallback", 20, None),
            (1, 1, 1, day(2), "LI-1", 8, PROVIDER, "fallback", 20, None),
            (1, 1, 1, day(2), "LI-1", 7, "other", "fallback", 20, None),
            (1, 1, 1, day(3), "LI-1", 7, PROVIDER, "off_calendar", 30, 0),
            (1, 1, 1, day(3), "LI-1", 8, PROVIDER, "off_calendar", 30, 0),
            (1, 1, 1, day(4), "LI-1", 7, PROVIDER, "conflict", -40, 0),
            (1, 2, 1, day(2), "LI-2", 9, PROVIDER, "vetoed", 50, 0),
            (1, 3, 1, day(2), None, None, None, "unmapped", 60, 0),
            (1, 2, 1, day(4), "LI-2", 9, PROVIDER, "no_metadata", 70, 0),
        ],
    ),
    "attribution_funnel": (
        OUTCOMES,
        [
            (day(1), "creative", 2, 10, 3),
            (day(2), "fallback", 1, 20, 0),
            (day(2), "vetoed", 1, 50, 0),
            (day(2), "unmapped", 1, 60, 0),
            (day(3), "off_calendar", 1, 30, 0),
            (day(4), "conflict", 1, -40, 0),
            (day(4), "no_metadata", 1, 70, 0),
        ],
    ),
    "withheld_delivery": (
        OUTCOMES,
        [
            ("LI-1", "off_calendar", 1, 1, day(3), day(3), 30, 0),
            ("LI-1", "conflict", 1, 1, day(4), day(4), -40, 0),
            ("LI-2", "vetoed", 1, 1, day(2), day(2), 50, 0),
        ],
    ),
    "overcounted_delivery": (
        OUTCOMES,
        [(1, day(1), 1, 2, 0, 2), (1, day(2), 1, 2, 20, 0)],
    ),
    "partial_import_totals": (
        OUTCOMES,
        [
            (day(1), "LI-1", "7", NEW_YORK, 1, 10, 1, 10, 5),
            (day(1), "LI-1", "7", NEW_YORK, 2, None, 4, 10, 5),
        ],
    ),
    "expand_map_days": (
        OUTCOMES,
        [
            (PROVIDER, "1", "LI-1", day(1), 1, 1, False),
            (PROVIDER, "1", "LI-1", day(2), 2, 2, True),
            (PROVIDER, "1", "LI-1", day(4), 1, 1, False),
            ("other", "1", "LI-1", day(2), 1, 1, True),
            *[(PROVIDER, "2", "LI-2", day(n), 1, 1, False) for n in (1, 2, 4)],
            (PROVIDER, "03", "LI-3", day(1), 1, 1, False),
        ],
    ),
    "classify_conflicts": (
        OUTCOMES,
        [("LI-1", 2, 0, 1, True), ("LI-2", 1, 1, 0, False)],
    ),
    "target_drift": (
        OUTCOMES | {REPORT.name: STORED_ROWS},
        [("1", 0, 0, 1, 1, 1), ("2", 1, 0, 1, 0, 0)],
    ),
    "key_violations": (
        OUTCOMES
        | {
            REPORT.name: STORED_ROWS,
            "maps": [*OUTCOMES["maps"], mapping("IO-1", 7, 1, day(1), day(1))],
        },
        [
            ("stored", day(1), "2", None, PROVIDER, None, 3),
            ("expected", day(1), "1", "7", PROVIDER, NEW_YORK, 2),
        ],
    ),
    "mixed_grain_days": (
        {REPORT.name: STORED_ROWS},
        [(day(2), "1", PROVIDER, NEW_YORK, 1, 40, 0)],
    ),
    "provider_overlap": (
        {REPORT.name: STORED_ROWS},
        [("1", "DoubleClick", 1, 10, 40, 0.25), ("2", "other", 1, 3, 0, None)],
    ),
    "unmapped_delivery_runs": (
        {
            "raw_delivery": [
                *(fact(1, day(n), n) for n in (1, 2, 3, 4, 6)),
                fact(1, day(1), None, 5, ad_id=2),
            ],
            "maps": [
                mapping("LI-1", 1, 1, day(3), day(3), vendor="other"),
                mapping("LI-1", 1, 1, day(6), day(4)),
            ],
        },
        [
            (1, day(1), day(2), 3, 3, 5),
            (1, day(4), day(4), 1, 4, 0),
            (1, day(6), day(6), 1, 6, 0),
        ],
    ),
    "restatement_deltas": (
        {
            "raw_delivery": [
                fact(placement, day(1), 10, 0, import_record_id=5)
                for placement in (1, 2, 3, 4)
            ],
            "late_delivery": [
                fact(1, day(1), 10, 0, import_record_id=6),
                fact(2, day(1), 99, 9, import_record_id=4),
                fact(3, day(1), 10, None, import_record_id=6),
                fact(4, day(1), 7, 1, import_record_id=6),
                *[fact(5, day(1), 100, None)] * 2,
                fact(6, day(1), 1000, site_keyname=None),
            ],
        },
        [(1, day(1), 1, 2, 97, 1)],
    ),
    "detect_alignment_conflicts": (
        OVERLAPS,
        [
            ("LI-1", "LI-1", PROVIDER, day(5), day(5), [9, 10], ["1"]),
            ("LI-1", "LI-2", PROVIDER, day(2), day(4), [8, 10], ["1"]),
            ("LI-2", "LI-1", PROVIDER, day(2), day(4), [8, 10], ["1"]),
        ],
    ),
    "conflict_register_audit": (
        OVERLAPS,
        [
            ("LI-1", "LI-1", 0, 1, 0),
            ("LI-1", "LI-2", 1, 1, 2),
            ("LI-2", "LI-1", 0, 2, 0),
        ],
    ),
    "merge_conflict_ranges": (
        OVERLAPS,
        [
            ("LI-1", day(4), date(2099, 12, 31), 2),
            ("LI-3", day(1), day(3), 2),
            ("LI-3", day(20), day(20), 1),
        ],
    ),
    "conflict_clusters": (
        OVERLAPS,
        [
            ("LI-1", "LI-1", 3),
            ("LI-2", "LI-1", 3),
            ("LI-3", "LI-1", 3),
            ("LI-7", "LI-7", 2),
            ("li-8", "LI-7", 2),
        ],
    ),
    "mapping_gaps": (OVERLAPS, [(PROVIDER, "1", day(8), day(9), 2)]),
    "flight_code_collisions": (
        {
            "maps": [
                *(
                    mapping("LI-7", creative, n, day(1), day(1))
                    for n, creative in enumerate((1, 1, 2))
                ),
                *(
                    mapping(code, 1, 1, day(1), day(1))
                    for code in ("li-7", "LI-", "LI-8")
                ),
                mapping("X", 2, 1, day(1), day(1)),
                mapping("IO-8", 1, 1, day(1), day(1), is_deleted=True),
            ]
        },
        [
            ("LI-7", "7", 2, 3, 1),
            ("li-7", "7", 2, 1, 1),
            ("LI-", "", 2, 1, 0),
            ("X", "", 2, 1, 0),
        ],
    ),
    "near_miss_vendor_ids": (
        {
            "raw_delivery": [
                fact(placement, day(1), 1) for placement in (1234, 1235, 5678)
            ],
            "maps": [
                mapping("LI-1", 1, vendor_id, day(1), day(1))
                for vendor_id in (" 001234 ", "12é34", "2134", "5678", "567")
            ],
        },
        [(" 001234 ", 1234, 0), (" 001234 ", 1235, 1), ("12é34", 1234, 1)],
    ),
    "map_edit_reach": (
        {
            "maps": [
                *(
                    mapping(code, 1, n, day(1), day(1))
                    for n, pair in enumerate(("ac", "Bc", "cd"))
                    for code in pair
                ),
                mapping("e", 1, 2, day(1), day(1), vendor="other"),
                mapping("f", 1, 2, day(1), day(1), is_deleted=True),
            ],
            "map_edits": [
                mapping(code, 1, 9, day(1), day(1), edit_id=n)
                for n, code in enumerate("aaBz")
            ],
        },
        [("a", 0, "a"), ("B", 0, "B"), ("z", 0, "z"), ("c", 1, "B"), ("d", 2, "B")],
    ),
    "import_log_audit": (
        {
            "import_records": [
                {"id": 2, "vendor": None, "status": "COMPLETE"},
                {"id": 3, "vendor": "DoubleClick", "status": "FAILED"},
                {"id": 4, "vendor": PROVIDER, "status": None},
                *(
                    {"id": import_id, "vendor": PROVIDER, "status": "COMPLETE"}
                    for import_id in (5, 6, 7, 8)
                ),
            ],
            "import_metadata": [metadata(import_id) for import_id in (3, 6, 6, 7, 8)],
            "raw_delivery": [
                fact(n, day(1), 1, import_record_id=import_id)
                for n, import_id in enumerate((1, 6, 8, 8))
            ],
        },
        [
            (1, None, None, 0, 1, "unlogged"),
            (2, None, "COMPLETE", 0, 0, "other_vendor"),
            (3, "DoubleClick", "FAILED", 1, 0, "wrong_vendor"),
            (4, PROVIDER, None, 0, 0, "not_complete"),
            (5, PROVIDER, "COMPLETE", 0, 0, "no_metadata"),
            (6, PROVIDER, "COMPLETE", 2, 1, "repeated_metadata"),
            (7, PROVIDER, "COMPLETE", 1, 0, "no_facts"),
            (8, PROVIDER, "COMPLETE", 1, 2, "ok"),
        ],
    ),
    "import_window_check": (
        {
            "import_metadata": [
                metadata(1, start_date="2025-05-02", end_date="5/3/2025"),
                metadata(1, start_date="05/2/2025", end_date="2025-05-03"),
                metadata(1, start_date=" 2025-05-02", end_date="2/30/2025"),
                metadata(2, start_date="2025-5-2", end_date="2025-05-03"),
            ],
            "raw_delivery": [fact(1, day(n), 1) for n in range(1, 6)],
        },
        [
            (1, day(2), day(3), 5, 1, 2),
            (1, None, None, 5, None, None),
            (2, None, day(3), 0, None, 0),
        ],
    ),
    "reporting_lag_profile": (
        {
            "import_metadata": [
                *(
                    metadata(1, imported_at=ts)
                    for ts in (None, datetime(2025, 5, 9), datetime(2025, 5, 2, 23, 59))
                ),
                metadata(2),
            ],
            "raw_delivery": [
                *(fact(placement, day(1), 10) for placement in (1, 2, 3)),
                fact(1, day(3), None),
                fact(1, day(0), 5),
                fact(9, day(1), 1000, import_record_id=2),
            ],
        },
        [
            (day(1), -1, 1, 0, 0.25),
            (day(1), 1, 3, 30, 1.0),
            (date(2025, 4, 1), 2, 1, 5, 1.0),
        ],
    ),
    "validate_inputs": (
        {
            "raw_delivery": OUTCOMES["raw_delivery"],
            "late_delivery": [fact(1, day(1), 1)] * 3 + [fact(1, None, 1)] * 2,
            "import_metadata": [
                *OUTCOMES["import_metadata"],
                metadata(4, None),
                metadata(5, ""),
            ],
            "maps": [
                *OVERLAPS["maps"],
                mapping("LI-1\n", 1, 1, day(1), day(1), is_deleted=None),
            ],
            "alignment_conflicts": OVERLAPS["alignment_conflicts"],
        },
        [
            ("raw_delivery", "negative_count", 1),
            ("raw_delivery", "clicks_over_impressions", 1),
            ("raw_delivery", "no_metadata", 1),
            ("late_delivery", "null_key", 2),
            ("late_delivery", "repeated_key", 3),
            ("import_metadata", "repeated_key", 2),
            ("import_metadata", "null_zone", 1),
            ("maps", "reversed_range", 1),
            ("maps", "null_flag", 1),
            ("maps", "odd_code", 1),
            ("alignment_conflicts", "reversed_range", 1),
            ("alignment_conflicts", "null_range", 1),
            ("alignment_conflicts", "null_code", 2),
        ],
    ),
}
