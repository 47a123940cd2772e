from adtally.schemas import PROVIDER, REPORT
from tests.builders import day, fact, mapping, metadata, make_report_row, make_requests

# Import 1 has delivery data for flights 1 and 2. Flight 3 has two codes that produce conflicting rows, and import 4 has no metadata.
TABLES = {
    "raw_delivery": [
        fact(1, day(1), 10),
        fact(1, day(3), None),
        fact(1, day(9), 10, import_record_id=2),
        fact(1, day(5), 10, import_record_id=4),
        fact(2, day(1), 10),
        fact(3, day(1), 10, import_record_id=3),
    ],
    "import_metadata": [metadata(import_id) for import_id in (1, 2, 3)],
    "maps": [
        mapping("LI-1", 7, 1, day(1), day(3)),
        mapping("LI-1", 7, 1, day(6), day(6), is_deleted=True),
        mapping("LI-2", 7, 1, day(3), day(2)),
        mapping("LI-2", 7, 2, day(1), day(1)),
        mapping("LI-3", 7, 3, day(1), day(1)),
        mapping("IO-3", 7, 3, day(1), day(1)),
    ],
    REPORT.name: [
        make_report_row(day(1), "1", 7, 1, 0, is_deleted=True),
        *[make_report_row(day(2), "1", 7, 1, 0, time_zone=None)] * 2,
        make_report_row(day(2), "1", 7, 1, 0, provider="other"),
        make_report_row(day(2), "3", 7, 1, 0),
    ],
    "refresh_requests": make_requests(
        ("li_code", "LI-1"),
        ("flight_id", "2"),
        ("import_id", "001"),
        ("flight_id", "3"),
        ("li_code", "XX-1"),
        ("import_id", "2"),
        ("import_id", "one"),
        ("flight_id", "3"),
    ),
}

CASES = {
    "affected_flights": (
        TABLES,
        [
            (0, "1", True, 2),
            (1, "2", True, 1),
            (2, "1", False, 2),
            (2, "2", False, 1),
            (3, "3", True, 2),
            (4, "1", True, 0),
            (7, "3", True, 2),
        ],
    ),
    "request_impact": (
        TABLES,
        [
            ("li_code", "LI-1", False, 1, 1, 2),
            ("flight_id", "2", False, 1, 0, 0),
            ("import_id", "001", False, 2, 1, 0),
            ("flight_id", "3", True, 0, 0, 0),
            ("li_code", "XX-1", False, 0, 0, 2),
            ("import_id", "2", False, 0, 0, 0),
        ],
    ),
    "independent_request_groups": (
        TABLES,
        [*[(seq, 0, 4, 2) for seq in (0, 1, 2, 4)], (3, 3, 2, 1), (7, 3, 2, 1)],
    ),
    "map_date_bounds": (
        TABLES,
        [
            ("li_code", "LI-1", "1", day(1), day(6)),
            ("flight_id", "2", "1", day(3), day(2)),
            ("flight_id", "2", "2", day(1), day(1)),
            ("flight_id", "3", "3", day(1), day(1)),
        ],
    ),
    "refresh_read_set": (
        TABLES,
        [
            ("li_code", "LI-1", 1, 2, 1, day(1), day(3), 2),
            ("li_code", "LI-1", 4, 1, 1, day(5), day(5), 2),
            ("flight_id", "2", 1, 1, 1, day(1), day(1), 1),
            ("import_id", "001", 1, 3, 2, day(1), day(3), 3),
            ("flight_id", "3", 3, 1, 1, day(1), day(1), 2),
            ("import_id", "2", 2, 1, 1, day(9), day(9), 0),
        ],
    ),
    "import_date_bounds": (
        TABLES,
        [
            (1, "1", day(1), day(3), 2),
            (1, "2", day(1), day(1), 1),
            (2, "1", day(9), day(9), 1),
            (3, "3", day(1), day(1), 1),
            (4, "1", day(5), day(5), 1),
        ],
    ),
    "prune_maps": (
        TABLES,
        [
            (1, "LI-1", 7, day(1), day(3), PROVIDER, "1"),
            (1, "LI-2", 7, day(3), day(2), PROVIDER, "1"),
            (1, "LI-2", 7, day(1), day(1), PROVIDER, "2"),
            (3, "LI-3", 7, day(1), day(1), PROVIDER, "3"),
            (3, "IO-3", 7, day(1), day(1), PROVIDER, "3"),
        ],
    ),
}
