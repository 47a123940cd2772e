from datetime import date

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

STORED_TABLES = {
    REPORT.name: [
        *[make_report_row(day(1), "1", 9, 50, 1)] * 2,
        make_report_row(day(1), "1", 10, 100, 2, time_zone=None),
        make_report_row(day(8), "1", 7, 20, 2),
        make_report_row(day(8), "1", 8, None, 1),
        make_report_row(day(8), "1", None, 30, None),
        make_report_row(day(9), "1", 7, 1000, 100, is_deleted=None),
        make_report_row(day(9), "1", 7, None, 100, provider=None),
    ]
}


def make_booking(units: int | None, start: int, end: int) -> dict:
    return {
        "placement_total_booked_units": units,
        "placement_start_date": day(start),
        "placement_end_date": day(end),
    }


CASES = {
    "flight_totals": (
        STORED_TABLES,
        [
            ("1", PROVIDER, day(1), day(8), 2, 4, 250, 7, 30, 0.028),
            ("1", None, day(9), day(9), 1, 1, 0, 100, 0, None),
        ],
    ),
    "flight_daily_trend": (
        STORED_TABLES,
        [
            ("1", day(1), 200, 4, 200, 200, 0.02),
            *[("1", day(n), 0, 0, 200, 200, 0.02) for n in range(2, 8)],
            ("1", day(8), 50, 3, 250, 50, 0.06),
        ],
    ),
    "top_creatives": (
        STORED_TABLES,
        [("1", 1, "7", 20, 2), ("1", 2, "10", 100, 2), ("1", 3, "9", 100, 2)],
    ),
    "flight_spend": (
        {
            "raw_delivery": [
                fact(1, day(1), 1500, 7, placement_cost_structure=" cpm "),
                fact(1, day(2), 1500, -1, placement_cost_structure="CPC"),
                fact(1, day(3), 1500, 7, placement_cost_structure=None),
                fact(1, day(4), 250, 7, placement_cost_structure="CPM"),
                fact(2, day(4), None, 7, placement_cost_structure="CPM"),
            ],
            "maps": [
                mapping("LI-1", 1, 1, day(1), day(4)),
                mapping("IO-1", 2, 1, day(1), day(4)),
                mapping("LI-2", 1, 1, day(4), day(9), vendor="other"),
            ],
        },
        [("1", day(1), 3, 1, 1.0), (None, day(1), 2, 0, 0.5)],
    ),
    "split_fallback": (
        {
            "raw_delivery": [
                fact(1, day(1), 5),
                fact(2, day(1), -9),
                fact(1, day(2), 80),
                fact(1, day(3), None),
            ],
            "import_metadata": [metadata(1)],
            "maps": [
                mapping("LI-1", n, n, day(1), day(end))
                for n, end in ((1, 3), (2, 2), (3, 2), (4, 1))
            ],
            "alignment_conflicts": [conflict("LI-1", "LI-1", day(2), day(3))],
            "calendar": [{"report_date": day(n)} for n in (2, 3)],
        },
        [
            (day(2), "LI-1", NEW_YORK, "1", 0.75, 60.0),
            (day(2), "LI-1", NEW_YORK, "2", 0.125, 10.0),
            (day(2), "LI-1", NEW_YORK, "3", 0.125, 10.0),
            (day(3), "LI-1", NEW_YORK, "1", 1.0, None),
        ],
    ),
    "delivery_rollup": (
        {
            "raw_delivery": [
                fact(1, day(1), 10, 1),
                fact(1, day(31), 20, None, site_keyname="Site"),
                fact(2, day(32), None),
            ]
        },
        [
            (day(1), 3, 1, 1, "site", 1, 1, 10, 1),
            (day(1), 3, 1, 1, "Site", 1, 1, 20, 0),
            (day(1), 2, 1, 1, None, 2, 1, 30, 1),
            (day(1), 1, 1, None, None, 2, 1, 30, 1),
            (day(1), 0, None, None, None, 2, 1, 30, 1),
            (date(2025, 6, 1), 3, 1, 1, "site", 1, 1, 0, 0),
            (date(2025, 6, 1), 2, 1, 1, None, 1, 1, 0, 0),
            (date(2025, 6, 1), 1, 1, None, None, 1, 1, 0, 0),
            (date(2025, 6, 1), 0, None, None, None, 1, 1, 0, 0),
        ],
    ),
    "placement_pacing": (
        {
            "raw_delivery": [
                fact(1, day(1), 100, **make_booking(5, 1, 1)),
                fact(1, day(2), -25, **make_booking(100, 1, 10)),
                fact(2, day(5), 7, **make_booking(5, 1, 10)),
                fact(2, day(5), None, ad_id=2, **make_booking(None, 1, 10)),
                fact(3, day(1), 9, **make_booking(10, 6, 10)),
            ]
        },
        [(1, 100, 75, day(1), 1.5), (2, None, 7, None, None), (3, 10, 9, None, None)],
    ),
    "delivery_anomalies": (
        {
            "raw_delivery": [
                *(
                    fact(1, day(n), total)
                    for n, total in enumerate(
                        (100, 100, 100, 100, 200, 200, 9000, 500, 751, 19)
                    )
                ),
                *(fact(2, day(n), 100) for n in range(7)),
                fact(2, day(29), 9000),
            ]
        },
        [(1, day(8), 751, 150.0, "spike"), (1, day(9), 19, 200.0, "drop")],
    ),
    "heavy_delivery_keys": (
        {
            "raw_delivery": [
                fact(max(n, 1), day(n), 1, campaign_id=n, import_record_id=n)
                for n in range(200)
            ]
        },
        [("placement_id", "1", 2), ("site_keyname", "site", 200)],
    ),
}
