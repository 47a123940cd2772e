"""Parse events: batches of stream records delivered to a consumer as raw JSON."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from adtally.functions.strict_json import parse_object, get_string_field
from adtally.schemas import TRIGGER_BATCHES

BAD_EVENT = "bad_event"

# Event JSON keys: the records array, the default key that nests a record's fields, and the fields themselves.
RECORDS_FIELD = "Records"
RECORD_KEY = "stream"
TEXT_FIELDS = {
    "sequence_number": "sequenceNumber",
    "partition_key": "partitionKey",
    "data": "data",
}
ARRIVAL_FIELD = "approximateArrivalTimestamp"

LATEST_ARRIVAL_SECONDS = 4_000_000_000


def _parse_arrival_time(seconds: object) -> datetime | None:
    if not (isinstance(seconds, float) and 0 <= seconds <= LATEST_ARRIVAL_SECONDS):
        return None
    milliseconds = Decimal(repr(seconds)).scaleb(3).to_integral_value(ROUND_HALF_UP)
    return datetime(1970, 1, 1) + timedelta(milliseconds=int(milliseconds))


def _parse_record(raw_record: object, record_key: str) -> dict:
    fields = raw_record.get(record_key) if isinstance(raw_record, dict) else None
    fields = fields if isinstance(fields, dict) else {}
    string_fields = {
        name: get_string_field(fields, key) for name, key in TEXT_FIELDS.items()
    }
    return string_fields | {
        "arrived_at": _parse_arrival_time(fields.get(ARRIVAL_FIELD))
    }


def _parse_records(body: str | None, record_key: str) -> list[dict] | None:
    raw_records = (parse_object(body) or {}).get(RECORDS_FIELD)
    return (
        [_parse_record(record, record_key) for record in raw_records]
        if isinstance(raw_records, list)
        else None
    )


def parse_event_batches(events: DataFrame, record_key: str = RECORD_KEY) -> DataFrame:
    """Parse each event's ``body`` into ``records``, setting ``error`` if it is not a JSON object with a records array.

    Record fields are nested under ``record_key``. A missing or wrongly typed field becomes null without
    affecting the others. ``from_json`` cannot distinguish those JSON types, so parsing uses an Arrow UDF.
    """
    records_type = DataType.fromDDL(TRIGGER_BATCHES.types["records"])

    @F.arrow_udf(records_type)
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_records(body.as_py(), record_key) for body in bodies],
            to_arrow_type(records_type),
        )

    parsed = events.withColumn("records", parse(F.try_validate_utf8("body")))
    return parsed.withColumn("error", F.when(F.isnull("records"), BAD_EVENT))
