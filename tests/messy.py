"""Generate small random tables with key collisions, overlapping ranges and other edge cases.

The malformed ids, dates and messages are synthetic test data.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from adtally.schemas import PROVIDER
from tests.builders import (
    NEW_YORK,
    conflict,
    day,
    encoded,
    make_event,
    fact,
    mapping,
    make_message,
    metadata,
    make_report_row,
    make_requests,
)

CODES = [f"LI-{i}" for i in range(1, 13)] + [
    "IO-1",
    "li-2",
    "LI-3 ",
    "LI-é😀",
    "LI-",
    "X",
]
PLACEMENTS = [0, 7, 70, 71, 123, 124, 1234, 5000, 5001, 9_000_000_000]
VENDOR_IDS = ["7", "70", "123", "1234", "5000", "9000000000"] * 4 + [
    "007",
    " 71",
    "12é",
    "500",
    "000",
    "",
    "+7",
]
ZONES = [NEW_YORK] * 4 + ["UTC", "UTC ", "", None]
DATE_TEXTS = ["2025-05-03", "5/20/2025", "05/09/2025"]
DATE_TEXTS += ["2025-02-30", "2025-5-3", " 2025-05-03", "2025-05-03\n", "", None]
BAD_MESSAGES = [
    None,
    "",
    "not base64!",
    encoded("{"),
    encoded("[1]"),
    encoded(b"\xff"),
    make_message("li_code", 1),
]


class _Generator(Random):
    def some_day(self) -> date:
        return day(self.randint(-4, 34))

    def moment(self) -> datetime:
        # The range includes the hour skipped by the daylight saving time transition in New York.
        return datetime(2025, 3, 9) + timedelta(
            minutes=5 * self.randint(0, 60), microseconds=self.choice([0, 0, 1500])
        )

    def or_none(self, value: object, null_probability: float = 0.1) -> object:
        return None if self.random() < null_probability else value

    def count(self, max_value: int) -> int | None:
        return self.choice([None, 0, -5, 2**31 - 1] + [self.randint(1, max_value)] * 16)

    def span(self) -> tuple[date, date]:
        start = self.some_day()
        edge_case_ends = [date(9999, 12, 31), start - timedelta(2)]
        return start, self.choice(
            edge_case_ends + [start + timedelta(self.randint(0, 9))] * 14
        )

    def fact(self) -> dict:
        start, end = self.span()
        return fact(
            self.choice(PLACEMENTS),
            self.some_day(),
            self.count(1000),
            self.count(20),
            import_record_id=self.randint(1, 12),
            ad_id=self.randint(1, 3),
            advertiser_id=self.randint(1, 2),
            campaign_id=self.randint(1, 2),
            site_keyname=self.choice(["news", "News", "sport\n", ""]),
            placement=self.choice([None, "", "brand|news|homepage|300x250"]),
            placement_rate=Decimal(self.choice(["0", "1.85", "12.000000000000000001"])),
            placement_cost_structure=self.choice(
                ["CPM", " cpm ", "CPC", "CPM\t", "Flat Rate", None]
            ),
            placement_total_booked_units=self.choice([None, 0, -1, 2000, 9000, 9000]),
            placement_start_date=self.or_none(start),
            placement_end_date=self.or_none(end),
        )

    def metadata(self, import_record_id: int) -> dict:
        return metadata(
            import_record_id,
            self.choice(ZONES),
            imported_at=self.or_none(self.moment() + timedelta(self.randint(0, 90))),
            start_date=self.choice(DATE_TEXTS),
            end_date=self.choice(DATE_TEXTS),
        )

    def mapping(self) -> dict:
        return mapping(
            self.choice(CODES),
            self.randint(1, 3),
            self.choice(VENDOR_IDS),
            *self.span(),
            vendor=self.choice([PROVIDER] * 4 + ["other"]),
            is_deleted=self.choice([False] * 8 + [True, None]),
        )

    def conflict(self) -> dict:
        code, (start, end) = self.choice(CODES), self.span()
        conflicting_code = self.choice([code] * 4 + [None, self.choice(CODES)])
        return conflict(
            self.or_none(code), conflicting_code, self.or_none(start), self.or_none(end)
        )

    def stored(self) -> dict:
        return make_report_row(
            day(self.randint(1, 9)),
            self.choice([*CODES, "LI-gone"])[3:],
            self.choice([1, 2, 3, None]),
            self.count(1000),
            self.count(20),
            provider=self.choice([PROVIDER] * 6 + ["DoubleClick", "other", None]),
            time_zone=self.choice(ZONES),
            updated_at=self.or_none(self.moment()),
            is_deleted=self.choice([False] * 4 + [True, None]),
        )

    def request(self) -> tuple[str | None, str | None]:
        code = self.choice([*CODES, "LI-gone", "XX-4"])
        import_id = self.randint(1, 13)
        valid = [
            ("li_code", code),
            ("flight_id", code[3:]),
            ("import_id", str(import_id)),
            ("import_id", f"00{import_id}"),
        ]
        invalid = [
            (None, code),
            ("li_code", None),
            ("LI_CODE", code),
            ("import_id", "7\n"),
            ("import_id", "9" * 19),
        ]
        return self.choice(valid * 10 + invalid)

    def batch(self, batch_id: int) -> dict:
        records = [
            {
                "sequence_number": self.or_none(str(self.randint(1, 300))),
                "partition_key": self.or_none("key"),
                "arrived_at": self.or_none(self.moment()),
                "data": (
                    self.choice(BAD_MESSAGES)
                    if self.random() < 0.08
                    else make_message(*self.request())
                ),
            }
            for _ in range(self.randint(0, 6))
        ]
        records = [self.or_none(record, 0.02) for record in records]
        return {
            "batch_id": batch_id,
            "received_at": self.moment(),
            "records": self.or_none(records),
        }

    def logged(self, import_record_id: int) -> dict:
        return {
            "id": import_record_id,
            "vendor": self.choice([PROVIDER] * 6 + ["other", None]),
            "status": self.choice(["COMPLETE"] * 6 + ["FAILED", None]),
            "finished_at": self.or_none(self.moment() - timedelta(self.randint(0, 1))),
        }


def _deduplicate(rows: list[dict], *key: str) -> list[dict]:
    return list({tuple(row[name] for name in key): row for row in rows}.values())


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return random rows for every input table, keyed by table name."""
    gen = _Generator(seed)
    facts = _deduplicate(
        [gen.fact() for _ in range(700)], "ad_id", "placement_id", "campaign_id", "date"
    )
    corrections = [
        gen.choice(facts[:40]) | {"import_record_id": gen.randint(1, 13)}
        for _ in range(30)
    ]
    corrections += [row | {"clicks": gen.count(20)} for row in corrections] + [
        gen.fact() for _ in range(40)
    ]
    late_rows = [
        {name: gen.or_none(value, 0.01) for name, value in row.items()}
        for row in corrections
    ]
    # Map two line item codes of one flight to the same creative and date so that some scopes have key collisions.
    colliding_maps = [
        mapping(code, 1, 5001, day(36), day(36)) for code in ("LI-1", "IO-1")
    ]
    facts.append(fact(5001, day(36), 10, import_record_id=3))
    maps = [gen.mapping() for _ in range(110)] + colliding_maps
    maps = _deduplicate(
        maps,
        "li_code",
        "creative_rtb_id",
        "date_start",
        "date_end",
        "vendor",
        "vendor_id",
    )
    edited_maps = [
        gen.choice(maps[:3]) | {"is_deleted": gen.choice([True, False, None])}
        for _ in range(6)
    ]
    edits = [
        row | {"edit_id": i} for i, row in enumerate([*edited_maps, gen.mapping()])
    ]
    conflicts = [gen.conflict() for _ in range(40)]
    report_rows = [gen.stored() for _ in range(600)]
    batches = [gen.batch(i * 10**17) for i in range(-30, 30)]
    gen.shuffle(batches)
    facts += [gen.fact() | {"date": day(i)} for i in range(40, 62)]
    requests = make_requests(
        *(gen.request() for _ in range(45)), ("flight_id", "gone"), ("flight_id", "1")
    )
    events = [
        make_event(i, *(make_message(*gen.request()) for _ in range(i % 4)))
        for i in range(20)
    ]
    events += [
        make_event(20) | {"body": None},
        make_event(21) | {"body": '{"Records":[null,7,{"stream":{"data":7}}]}'},
    ]
    return {
        "raw_delivery": facts,
        "late_delivery": late_rows + late_rows[:10],
        "import_metadata": [gen.metadata(i) for i in [*range(1, 12), 2, 5, 20]]
        + [metadata(4)] * 2,
        "import_records": [gen.logged(i) for i in range(2, 24)],
        "maps": maps,
        "map_edits": edits + edits[:2],
        "alignment_conflicts": conflicts + conflicts[:4],
        "calendar": [{"report_date": day(i)} for i in range(-2, 40) if i % 7],
        "delivery_by_flight_creative_day": report_rows + report_rows[:20],
        "refresh_requests": requests,
        "trigger_batches": batches,
        "trigger_events": events,
    }
