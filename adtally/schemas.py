"""Declared schemas, keys and storage layouts of the tables that the jobs share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# The provider label of the report rows that refreshes write and own.
PROVIDER = "doubleclick"

# The two fields of a refresh request, and the three supported ID types.
ID_TYPE = "processing_id_type"
ID = "processing_id"
LINE_ITEM = "li_code"
FLIGHT = "flight_id"
IMPORT = "import_id"
ID_TYPES = (LINE_ITEM, FLIGHT, IMPORT)

MEASURES = ("impressions", "clicks")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, columns with their Spark SQL types, and storage layout.

    ``key`` identifies a row using null-safe equality. Rows are partitioned into directories by the
    hash of ``bucket_by`` and the date of ``day_by``, and sorted within each file by ``sort_by``.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    day_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )


FACTS = TableSpec(
    "raw_delivery",
    {
        "import_record_id": "bigint",
        "advertiser": "string",
        "advertiser_id": "bigint",
        "campaign": "string",
        "campaign_id": "bigint",
        "campaign_start_date": "date",
        "campaign_end_date": "date",
        "placement": "string",
        "placement_id": "bigint",
        "placement_start_date": "date",
        "placement_end_date": "date",
        "placement_total_booked_units": "int",
        "placement_rate": "decimal(38,18)",
        "placement_cost_structure": "string",
        "ad": "string",
        "ad_id": "bigint",
        "ad_status": "string",
        "site_keyname": "string",
        "date": "date",
        "impressions": "int",
        "clicks": "int",
        "downloaded_impressions": "bigint",
    },
    key=("ad_id", "placement_id", "campaign_id", "date"),
    bucket_by="import_record_id",
    sort_by=("import_record_id", "placement_id"),
)

LATE_FACTS = TableSpec("late_delivery", FACTS.types)

IMPORT_METADATA = TableSpec(
    "import_metadata",
    {
        "import_record_id": "bigint",
        "s3_path": "string",
        "credential": "string",
        "profile_id": "bigint",
        "imported_at": "timestamp_ntz",
        "date_time_generated": "string",
        "report_time_zone": "string",
        "subaccount_name": "string",
        "account_id": "bigint",
        "start_date": "string",
        "end_date": "string",
        "s3_updated_at": "timestamp_ntz",
    },
)

IMPORT_LOG = TableSpec(
    "import_records",
    {
        "id": "bigint",
        "vendor": "string",
        "extract_artifact": "string",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "metadata": "string",
    },
    key=("id",),
)

MAPS = TableSpec(
    "maps",
    {
        "li_code": "string",
        "creative_rtb_id": "bigint",
        "date_start": "date",
        "date_end": "date",
        "vendor": "string",
        "vendor_id": "string",
        "campaign_rtb_id": "string",
        "is_deleted": "boolean",
    },
    key=("li_code", "creative_rtb_id", "date_start", "date_end", "vendor", "vendor_id"),
    bucket_by="vendor_id",
    sort_by=("li_code",),
)

MAP_EDITS = TableSpec(
    "map_edits", {"edit_id": "bigint", "edited_at": "timestamp_ntz", **MAPS.types}
)

CONFLICTS = TableSpec(
    "alignment_conflicts",
    {
        "li_code": "string",
        "li_code_2": "string",
        "vendor": "string",
        "date_start": "date",
        "date_end": "date",
        "creative_ids": "array<bigint>",
        "vendor_ids": "array<string>",
    },
)

CALENDAR = TableSpec("calendar", {"report_date": "date"}, key=("report_date",))

REPORT = TableSpec(
    "delivery_by_flight_creative_day",
    {
        "date": "date",
        "flight_id": "string",
        "creative_id": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "provider": "string",
        "time_zone": "string",
        "updated_at": "timestamp_ntz",
        "is_deleted": "boolean",
    },
    key=("date", "flight_id", "creative_id", "provider", "time_zone"),
    bucket_by="flight_id",
    sort_by=("flight_id", "date"),
)

REQUESTS = TableSpec(
    "refresh_requests", {"seq": "bigint", ID_TYPE: "string", ID: "string"}, key=("seq",)
)

TRIGGER_BATCHES = TableSpec(
    "trigger_batches",
    {
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        "records": (
            "array<struct<sequence_number:string,partition_key:string,arrived_at:timestamp_ntz,data:string>>"
        ),
    },
    key=("batch_id",),
)

TRIGGER_EVENTS = TableSpec(
    "trigger_events",
    {"batch_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
    key=("batch_id",),
)

# The tables of the operational database, as opposed to the queues that feed it.
SOURCE_TABLES = (FACTS, IMPORT_METADATA, MAPS, CONFLICTS, CALENDAR, IMPORT_LOG, REPORT)
