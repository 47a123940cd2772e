"""Sequential, pure-Python reference implementation of the refresh rules, used to verify the Spark plans."""

from __future__ import annotations

from collections import defaultdict

from adtally.schemas import ID, ID_TYPE, PROVIDER, REPORT, REQUESTS
from tests.builders import NOW, make_report_row
from tests.compare import sort_rows


def _covers_fact(row: dict, fact: dict) -> bool:
    return (
        None not in (row["date_start"], row["date_end"])
        and row["date_start"] <= fact["date"] <= row["date_end"]
    )


def _attribute_fact(tables: dict, fact: dict) -> list[tuple[str, int | None]]:
    """Return one (line item, creative) pair per attribution of the fact, including duplicates."""
    per_creative, per_flight = [], set()
    for mapping in tables["maps"]:
        same_placement = mapping["vendor_id"] == str(fact["placement_id"])
        if (
            same_placement
            and mapping["is_deleted"] is False
            and _covers_fact(mapping, fact)
        ):
            li_code = mapping["li_code"]
            conflicts = [
                row
                for row in tables["alignment_conflicts"]
                if row["li_code"] == li_code
            ]
            active_conflict_codes = [
                row["li_code_2"] for row in conflicts if _covers_fact(row, fact)
            ]
            has_cross_conflict = any(
                row["li_code_2"] not in (li_code, None) for row in conflicts
            )
            if not active_conflict_codes:
                per_creative.append((li_code, mapping["creative_rtb_id"]))
            elif (
                li_code in active_conflict_codes
                and not has_cross_conflict
                and {"report_date": fact["date"]} in tables["calendar"]
            ):
                per_flight.add((li_code, mapping["vendor"]))
    return per_creative + [(li_code, None) for li_code, _ in per_flight]


def _sum_measure(facts: list[dict], measure: str) -> int | None:
    values = [fact[measure] for fact in facts if fact[measure] is not None]
    return sum(values) if values else None


def expected_rows(tables: dict, id_type: str, id_value: str) -> list[dict]:
    groups = defaultdict(list)
    for fact in tables["raw_delivery"]:
        if id_type == "import_id" and fact["import_record_id"] != int(id_value):
            continue
        metadata_rows = [
            row
            for row in tables["import_metadata"]
            if row["import_record_id"] == fact["import_record_id"]
        ]
        for li_code, creative in _attribute_fact(tables, fact):
            if {"li_code": li_code, "flight_id": li_code[3:], "import_id": id_value}[
                id_type
            ] == id_value:
                for row in metadata_rows:
                    groups[
                        fact["date"], li_code, creative, row["report_time_zone"]
                    ].append(fact)
    return [
        make_report_row(
            date,
            li_code[3:],
            creative,
            _sum_measure(facts, "impressions"),
            _sum_measure(facts, "clicks"),
            time_zone=zone,
        )
        for (date, li_code, creative, zone), facts in groups.items()
    ]


def _report_key(row: dict) -> tuple:
    return tuple(row[column] for column in REPORT.key)


def apply_request(
    tables: dict, report: list[dict], id_type: str | None, id_value: str | None
) -> list[dict]:
    """Return the report after applying one request. A request that is invalid or yields duplicate keys is a no-op."""
    if id_type not in ("li_code", "flight_id", "import_id") or id_value is None:
        return report
    if id_type == "import_id" and not (
        id_value.isascii() and id_value.isdigit() and len(id_value) <= 18
    ):
        return report
    upserts = expected_rows(tables, id_type, id_value)
    upsert_keys = set(map(_report_key, upserts))
    if len(upsert_keys) < len(upserts):
        return report
    refreshed_flight_id = {"li_code": id_value[3:], "flight_id": id_value}.get(id_type)
    tombstone = {"is_deleted": True, "updated_at": NOW}
    return upserts + [
        (
            row | tombstone
            if (row["flight_id"], row["provider"]) == (refreshed_flight_id, PROVIDER)
            else row
        )
        for row in report
        if _report_key(row) not in upsert_keys
    ]


def as_tuples(report: list[dict]) -> list[tuple]:
    return sort_rows(
        [tuple(row[column] for column in REPORT.columns) for row in report]
    )


def apply_requests_sequentially(tables: dict) -> list[tuple]:
    """Apply all requests in ``tables`` to the stored report in order and return the resulting rows."""
    report = tables[REPORT.name]
    for request in tables[REQUESTS.name]:
        report = apply_request(tables, report, request[ID_TYPE], request[ID])
    return as_tuples(report)
