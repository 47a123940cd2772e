"""Tests for parsing raw JSON events. All events, including the malformed ones, are synthetic."""

import json
from datetime import datetime

from adtally.cli import main
from adtally.operators.events import parse_event_batches
from adtally.schemas import REPORT, TRIGGER_BATCHES, TRIGGER_EVENTS
from adtally.sources.folder import read_table
from adtally.sources.warehouse import Warehouse
from adtally.streaming import events, refresh
from tests.builders import (
    day,
    make_event,
    fact,
    make_df,
    mapping,
    make_message,
    metadata,
    write_tables,
)
from tests.compare import collect_sorted_rows

NULL_RECORD = (None, None, None, None)


def make_event_body(fields):
    return f'{{"Records":[{{"stream":{{{fields}}}}}]}}'


# Maps each body to its expected (sequence number, partition key, arrival time, data) records, or None if malformed.
CASES = {
    **dict.fromkeys(
        [
            None,
            "",
            "[]",
            '{"records":[]}',
            '{"Records":{}}',
            '{"Records":[]',
            '{"Records":[]}{}',
        ]
    ),
    '{"Records":[],"Records":7}': None,
    '{"Records":[NaN]}': None,
    '{"Records":7,\n"Records":[]}': [],
    '{"Records":[null,7,[],{"Stream":{"data":"a"}},{"stream":"a"},{"stream":{"data":" a"}}]}': [
        *[NULL_RECORD] * 5,
        (None, None, None, " a"),
    ],
    make_event_body(
        '"sequenceNumber":1,"partitionKey":true,"data":["a"],"approximateArrivalTimestamp":"1"'
    ): [NULL_RECORD],
    make_event_body(
        '"sequenceNumber":"1","partition\\u004bey":"\\u00e9","data":"a","data":"b"'
    ): [("1", "é", None, "b")],
    make_event_body(f'"{"k" * 60_000}":{"9" * 5000},"data":"a"'): [
        (None, None, None, "a")
    ],
    **{
        make_event_body(f'"approximateArrivalTimestamp":{epoch_seconds}'): [
            (None, None, arrived_at, None)
        ]
        for epoch_seconds, arrived_at in {
            "0": datetime(1970, 1, 1),
            "1751328000.1256": datetime(2025, 7, 1, 0, 0, 0, 126_000),
            "4e9": datetime(2096, 10, 2, 7, 6, 40),
            "4000000000.001": None,
            "-1": None,
            "true": None,
        }.items()
    },
}


def test_parses_valid_and_malformed_events(spark):
    events_df = make_df(spark, TRIGGER_EVENTS, [{"body": body} for body in CASES])
    assert {
        row.body: row.records for row in parse_event_batches(events_df).collect()
    } == CASES


def test_consumes_and_ingests_json_event_directory(spark, tmp_path):
    tables = {"raw_delivery": [fact(11, day(1), 10)], "import_metadata": [metadata(1)]}
    input_dir = write_tables(
        tmp_path / "in", **tables, maps=[mapping("LI-100", 1, 11, day(1), day(3))]
    )
    bodies = {
        10: make_event(10, make_message("li_code", "XX-100"))["body"],
        9: json.dumps(
            json.loads(make_event(9, make_message("flight_id", "100"))["body"]),
            indent=2,
        ),
        11: '{"Records":[',
    }
    (tmp_path / "events").mkdir()
    for batch_id, body in bodies.items():
        (tmp_path / "events" / f"event-{batch_id}.json").write_text(
            body.replace('"stream"', '"queue"')
        )
    output_dir = str(tmp_path / "out")
    common_args = [
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--stream",
        str(tmp_path / "events"),
    ]
    for command in (["consume", "--feed"], ["ingest"], ["ingest"]):
        progress_args = ["--progress", str(tmp_path / command[0])]
        assert (
            main(
                [
                    *command,
                    *common_args,
                    *progress_args,
                    "--format",
                    "json",
                    "--record-key",
                    "queue",
                ]
            )
            == 0
        )

    warehouse = Warehouse.open(spark, input_dir, output_dir)
    assert collect_sorted_rows(
        warehouse.read(REPORT).select("impressions", "is_deleted")
    ) == [(10, True)]
    assert collect_sorted_rows(
        refresh.change_feed(warehouse).select("batch_id", "action")
    ) == [(10, "deleted"), (9, "inserted")]
    status_df = warehouse.log(refresh.BATCH_STATUS).read().select("batch_id", "error")
    assert collect_sorted_rows(status_df) == [(10, None), (11, "bad_event"), (9, None)]
    assert collect_sorted_rows(
        read_table(spark, output_dir, TRIGGER_BATCHES).select("batch_id")
    ) == [(10,), (9,)]
    assert collect_sorted_rows(
        warehouse.log(events.QUARANTINED_EVENTS).read().select("batch_id", "body")
    ) == [(11, bodies[11])]
