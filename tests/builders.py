"""Builders for small test input tables. All names, paths and credential labels are synthetic."""

from __future__ import annotations

import base64
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.schemas import ID, ID_TYPE, PROVIDER, REPORT, TableSpec
from tests.compare import ALL_TABLES

NEW_YORK = "America/New_York"
EARLIER = datetime(2025, 7, 1)
NOW = datetime(2025, 8, 1)


def day(number: int) -> date:
    """Return the given day of May 2025. Out-of-range numbers roll over into earlier or later months."""
    return date(2025, 5, 1) + timedelta(number - 1)


def fact(
    placement_id: int,
    on: date,
    impressions: int | None,
    clicks: int | None = 0,
    **overrides: object,
) -> dict:
    return {
        "import_record_id": 1,
        "advertiser": "Advertiser",
        "advertiser_id": 1,
        "campaign": "Campaign",
        "campaign_id": 1,
        "placement_id": placement_id,
        "placement_rate": Decimal(2),
        "ad_id": 1,
        "site_keyname": "site",
        "date": on,
        "impressions": impressions,
        "clicks": clicks,
    } | overrides


def metadata(
    import_record_id: int, time_zone: str | None = NEW_YORK, **overrides: object
) -> dict:
    defaults = {
        "s3_path": "landing/report.csv",
        "credential": "made-up-label",
        "profile_id": 1,
    }
    return (
        defaults
        | {"import_record_id": import_record_id, "report_time_zone": time_zone}
        | overrides
    )


def mapping(
    li_code: str,
    creative_id: int,
    placement_id: int | str,
    start: date,
    end: date,
    **overrides: object,
) -> dict:
    return {
        "li_code": li_code,
        "creative_rtb_id": creative_id,
        "date_start": start,
        "date_end": end,
        "vendor": PROVIDER,
        "vendor_id": str(placement_id),
        "is_deleted": False,
    } | overrides


def conflict(
    li_code: str | None, li_code_2: str | None, start: date | None, end: date | None
) -> dict:
    return {
        "li_code": li_code,
        "li_code_2": li_code_2,
        "date_start": start,
        "date_end": end,
    }


def make_report_row(
    on: date,
    flight_id: str,
    creative: int | None,
    impressions: int | None,
    clicks: int | None,
    **overrides: object,
) -> dict:
    creative_id = None if creative is None else str(creative)
    values = (
        on,
        flight_id,
        creative_id,
        impressions,
        clicks,
        PROVIDER,
        NEW_YORK,
        NOW,
        False,
    )
    return dict(zip(REPORT.columns, values, strict=True)) | overrides


def make_requests(*pairs: tuple[str | None, str | None]) -> list[dict]:
    return [
        {"seq": seq, ID_TYPE: id_type, ID: id_value}
        for seq, (id_type, id_value) in enumerate(pairs)
    ]


def encoded(payload: str | bytes) -> str:
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def make_message(id_type: str | None, id_value: object) -> str:
    return encoded(json.dumps({ID_TYPE: id_type, ID: id_value}))


def batch(batch_id: int, *messages: str | None, at: datetime = EARLIER) -> dict:
    records = [
        {"sequence_number": f"{batch_id}-{pos}", "arrived_at": at, "data": data}
        for pos, data in enumerate(messages)
    ]
    return {"batch_id": batch_id, "received_at": at, "records": records}


def make_event(batch_id: int, *messages: str | None, at: datetime = EARLIER) -> dict:
    headers = [
        {"sequenceNumber": str(pos), "approximateArrivalTimestamp": pos / 8}
        for pos in range(len(messages))
    ]
    records = [
        {"stream": header | {"data": data}}
        for header, data in zip(headers, messages, strict=True)
    ]
    return {
        "batch_id": batch_id,
        "received_at": at,
        "body": json.dumps({"Records": records}),
    }


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_df(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``. Columns missing from a row are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, _arrow_schema(spec.ddl)), spec.ddl
    )


def write_file(path: Path, spec: TableSpec, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _arrow_schema(spec.ddl)), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for spec in ALL_TABLES:
        write_file(data_dir / f"{spec.name}.parquet", spec, tables.pop(spec.name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)
