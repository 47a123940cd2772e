from datetime import datetime, timedelta

from adtally.schemas import PROVIDER
from tests.builders import EARLIER, batch, make_message

FLIGHT = make_message("flight_id", "1")
OTHER_FLIGHT = make_message("flight_id", "1 ")

# Synthetic payload that simulates a corrupted record.
INVALID_PAYLOAD = "not base64"


def timestamp_at_minute(minute: float) -> datetime:
    return EARLIER + timedelta(minutes=minute)


def make_timed_batch(
    batch_id: int,
    arrived_minute: float | None,
    received_minute: float,
    *messages: str | None,
) -> dict:
    arrived_at = None if arrived_minute is None else timestamp_at_minute(arrived_minute)
    return batch(batch_id, *messages, at=arrived_at) | {
        "received_at": timestamp_at_minute(received_minute)
    }


def make_sequenced_batch(batch_id: int, *sequence_numbers: str | None) -> dict:
    return batch(batch_id) | {
        "records": [
            None,
            *(
                {"sequence_number": number, "data": INVALID_PAYLOAD}
                for number in sequence_numbers
            ),
        ]
    }


CASES = {
    "stream_trigger_rates": (
        {
            "trigger_batches": [
                make_timed_batch(1, 0, 60, FLIGHT, FLIGHT, INVALID_PAYLOAD),
                make_timed_batch(2, 59, 120, OTHER_FLIGHT, None),
                make_timed_batch(3, 60, 60, FLIGHT),
                make_timed_batch(4, None, 60, FLIGHT),
            ]
        },
        [
            (timestamp_at_minute(0), "flight_id", 3, 2, 1),
            (timestamp_at_minute(0), "invalid", 2, 0, 1),
            (timestamp_at_minute(60), "flight_id", 1, 1, 0),
        ],
    ),
    "stream_error_alarm": (
        {
            "trigger_batches": [
                make_timed_batch(3, 0, 0, INVALID_PAYLOAD, INVALID_PAYLOAD, FLIGHT),
                make_timed_batch(2, 0, 44, None),
                make_timed_batch(1, 0, 60, INVALID_PAYLOAD),
                make_timed_batch(4, 0, 5),
            ]
        },
        [(timestamp_at_minute(-15), 4, 3, 2), (timestamp_at_minute(0), 4, 3, 2)],
    ),
    "stream_trigger_bursts": (
        {
            "trigger_batches": [
                make_timed_batch(1, 25.5, 0, FLIGHT),
                make_timed_batch(
                    2, 15, 0, FLIGHT, FLIGHT, INVALID_PAYLOAD, OTHER_FLIGHT
                ),
                make_timed_batch(3, 5, 9000, FLIGHT),
                make_timed_batch(4, None, 20, FLIGHT),
            ]
        },
        [
            ("flight_id", "1", timestamp_at_minute(5), timestamp_at_minute(15), 3),
            ("flight_id", "1", timestamp_at_minute(25.5), timestamp_at_minute(25.5), 1),
            ("flight_id", "1 ", timestamp_at_minute(15), timestamp_at_minute(15), 1),
        ],
    ),
    "stream_redeliveries": (
        {
            "trigger_batches": [
                make_sequenced_batch(9, "1", "2", "2", None),
                make_sequenced_batch(3, "1", "01", None),
                make_sequenced_batch(5, "1"),
            ]
        },
        [("1", 3, 3, 9), ("2", 2, 9, 9)],
    ),
    "stream_import_trigger_lag": (
        {
            "import_records": [
                *(
                    {
                        "id": import_id,
                        "vendor": PROVIDER,
                        "status": "COMPLETE",
                        "finished_at": timestamp_at_minute(0),
                    }
                    for import_id in (7, 8)
                ),
                {
                    "id": 9,
                    "vendor": PROVIDER,
                    "status": "FAILED",
                    "finished_at": timestamp_at_minute(0),
                },
                {"id": 10, "vendor": PROVIDER, "status": "COMPLETE"},
            ],
            "trigger_batches": [
                *(
                    make_timed_batch(
                        batch_id, arrived_minute, 0, make_message("import_id", "007")
                    )
                    for batch_id, arrived_minute in enumerate((-1, 2, 1440, 1441, None))
                ),
                make_timed_batch(
                    9,
                    1,
                    1,
                    make_message("import_id", "9"),
                    make_message("flight_id", "8"),
                ),
            ],
        },
        [
            (7, timestamp_at_minute(0), 2, timestamp_at_minute(2), 120_000),
            (8, timestamp_at_minute(0), 0, None, None),
        ],
    ),
}
