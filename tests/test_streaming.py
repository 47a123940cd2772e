"""Streaming jobs return the same result regardless of batch boundaries, failures and restarts."""

from itertools import product

import pytest
from pyspark.errors import StreamingQueryException

from adtally.definitions import get_query_sql
from adtally.plans.corrections import load_late_facts
from adtally.schemas import (
    FACTS,
    ID,
    ID_TYPE,
    IMPORT_LOG,
    IMPORT_METADATA,
    LATE_FACTS,
    MAPS,
    REPORT,
    REQUESTS,
    TRIGGER_BATCHES,
    TRIGGER_EVENTS,
    TableSpec,
)
from adtally.sources.folder import read_stream
from adtally.sources.source import SchemaError
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse
from adtally.streaming import delivery, events, monitors, refresh
from adtally.streaming.refresh import OnError
from adtally.streaming.runner import Progress
from tests.builders import (
    NOW,
    batch,
    day,
    fact,
    make_df,
    mapping,
    make_message,
    metadata,
    write_file,
    write_tables,
)
from tests.by_hand import apply_request, as_tuples
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.messy import generate_messy_tables


def table(spec):
    return lambda warehouse: warehouse.read(spec).drop("li_code")


# Query name -> (function that starts the job, streaming input tables, result reader).
JOBS = {
    "stream_refresh": (
        lambda *args: refresh.start_refresh(*args, as_of=NOW),
        [TRIGGER_BATCHES],
        table(REPORT),
    ),
    "stream_change_feed": (
        lambda *args: refresh.start_refresh(*args, as_of=NOW, publish=True),
        [TRIGGER_BATCHES],
        refresh.change_feed,
    ),
    "ingest_trigger_events": (
        events.start_landing,
        [TRIGGER_EVENTS],
        events.landed_records,
    ),
    "reject_triggers": (
        refresh.start_screening,
        [TRIGGER_BATCHES],
        refresh.rejected_records,
    ),
    "stream_expected_delivery": (
        delivery.start_running_report,
        [FACTS],
        table(delivery.RUNNING_REPORT),
    ),
    "stream_late_corrections": (
        delivery.start_corrections,
        [LATE_FACTS],
        table(delivery.CORRECTED_TOTALS),
    ),
    "stream_trigger_rates": (
        monitors.start_rates,
        [TRIGGER_BATCHES],
        monitors.hourly_rates,
    ),
    "stream_error_alarm": (
        monitors.start_alarms,
        [TRIGGER_BATCHES],
        table(monitors.ALARMS),
    ),
    "stream_trigger_bursts": (
        monitors.start_bursts,
        [TRIGGER_BATCHES],
        table(monitors.BURSTS),
    ),
    "stream_redeliveries": (
        monitors.start_redeliveries,
        [TRIGGER_BATCHES],
        table(monitors.REDELIVERIES),
    ),
    "stream_import_trigger_lag": (
        monitors.start_announcements,
        [IMPORT_LOG, TRIGGER_BATCHES],
        monitors.announcement_lags,
    ),
}

TWO_FLIGHTS = {
    "raw_delivery": [fact(11, day(1), 10), fact(21, day(1), 20)],
    "import_metadata": [metadata(1), metadata(2)],
    "maps": [
        mapping("LI-100", 1, 11, day(1), day(3)),
        mapping("LI-200", 2, 21, day(1), day(3)),
    ],
}


@pytest.mark.parametrize(
    ("name", "order"),
    [*product(["stream_refresh"], ["rising", "falling"]), *product(JOBS, ["shuffled"])],
)
def test_incremental_runs_match_sql_over_full_input(
    spark, messy_dir, tmp_path, ahead, name, order
):
    def run(name, order):
        start_job, specs, read_result = JOBS[name]
        folder = tmp_path / name / order
        tables = generate_messy_tables(seed=1)
        if order != "shuffled":
            tables[TRIGGER_BATCHES.name].sort(
                key=lambda row: row["batch_id"], reverse=order == "falling"
            )
        warehouse = Warehouse.open(spark, messy_dir, str(folder / "out"))
        for part in range(3):
            for spec in specs:
                rows = tables[spec.name]
                chunk = rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
                write_file(folder / spec.name / f"{part}.parquet", spec, chunk)
            streams = [
                read_stream(spark, str(folder / spec.name), spec) for spec in specs
            ]
            start_job(
                *streams, warehouse, Progress(str(folder / "progress"))
            ).awaitTermination()
        return assert_matches_sql(
            read_result(warehouse), messy_dir, get_query_sql(name)
        )

    assert ahead(run) > 0


def test_refresh_handles_out_of_order_files_in_a_single_run(spark, messy_dir, tmp_path):
    rows = sorted(
        generate_messy_tables(seed=1)[TRIGGER_BATCHES.name],
        key=lambda row: -row["batch_id"],
    )
    for file_index, chunk in enumerate([rows[:20], rows[20:]]):
        write_file(
            tmp_path / "stream" / f"{file_index}.parquet", TRIGGER_BATCHES, chunk
        )
    batches_df = read_stream(
        spark, str(tmp_path / "stream"), TRIGGER_BATCHES, max_files=1
    )
    warehouse = Warehouse.open(spark, messy_dir, str(tmp_path / "out"))
    config = Progress(str(tmp_path / "progress"))
    query = refresh.start_refresh(
        batches_df, warehouse, config, OnError.QUARANTINE, NOW
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert_matches_sql(
        warehouse.read(REPORT), messy_dir, get_query_sql("stream_refresh_quarantine")
    )
    assert warehouse.log(refresh.BATCH_STATUS).read().count() == len(rows)


class Consumer:
    """Test harness that runs the refresh stream over two flights in a per-test directory."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.paths = [
            str(folder / name) for name in ("stream", "in", "out", "progress")
        ]
        self.warehouse = Warehouse.open(
            spark, write_tables(folder / "in", **TWO_FLIGHTS), str(folder / "out")
        )

    def send(self, batch_id, *messages):
        write_file(
            self.folder / "stream" / f"{batch_id}.parquet",
            TRIGGER_BATCHES,
            [batch(batch_id, *messages)],
        )

    def run(self, on_error=OnError.STOP):
        report_df = refresh.refresh_from_folder(
            self.warehouse.spark, *self.paths, on_error
        )
        return collect_sorted_rows(report_df.select("flight_id", "impressions"))

    def log(self, spec, *columns):
        return collect_sorted_rows(self.warehouse.log(spec).read().select(*columns))


def fail_once(monkeypatch, after_publishing):
    """Inject a one-time failure just before or just after the next table version is published."""
    original_publish = Table._publish

    def failing_publish(self, version):
        monkeypatch.undo()
        if after_publishing:
            original_publish(self, version)
        raise OSError("stopped for the test")

    monkeypatch.setattr(Table, "_publish", failing_publish)


def test_bad_record_skips_rest_of_batch_and_is_logged_once_on_replay(
    spark, tmp_path, monkeypatch
):
    consumer = Consumer(spark, tmp_path)
    consumer.send(
        1,
        make_message("flight_id", "100"),
        "made-up garbage",
        make_message("flight_id", "200"),
    )
    consumer.send(2)
    fail_once(monkeypatch, after_publishing=False)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        consumer.run()
    assert consumer.warehouse.read(REPORT).isEmpty()

    assert consumer.run() == [("100", 10)]
    assert consumer.log(refresh.REJECTED_RECORDS, "pos", "reason") == [
        (1, "undecodable"),
        (2, "skipped"),
    ]
    assert consumer.log(refresh.BATCH_STATUS, "*") == [
        (1, 3, 1, "undecodable", "Failed to process 3 records"),
        (2, 0, 0, None, "Successfully processed 0 records."),
    ]


def test_quarantine_keeps_valid_records_and_late_facts_require_a_new_trigger(
    spark, tmp_path
):
    consumer = Consumer(spark, tmp_path)
    consumer.send(
        1,
        make_message("flight_id", "100"),
        "made-up garbage",
        make_message("flight_id", "200"),
    )
    assert consumer.run(OnError.QUARANTINE) == [("100", 10), ("200", 20)]

    late_facts = [
        fact(11, day(1), 11, import_record_id=2),
        fact(21, day(1), 22, import_record_id=2),
    ]
    load_late_facts(consumer.warehouse, make_df(spark, LATE_FACTS, late_facts))
    assert consumer.run(OnError.QUARANTINE) == [("100", 10), ("200", 20)]

    consumer.send(2, make_message("li_code", "LI-200"))
    assert consumer.run(OnError.QUARANTINE) == [("100", 10), ("200", 22)]
    assert consumer.log(refresh.REJECTED_RECORDS, "data", "reason") == [
        ("made-up garbage", "undecodable")
    ]


def test_restart_after_late_load_matches_reference_and_rerun_is_idempotent(
    spark, messy_dir, tmp_path
):
    tables = generate_messy_tables(seed=1)
    paths = [
        str(tmp_path / "stream"),
        messy_dir,
        str(tmp_path / "out"),
        str(tmp_path / "progress"),
    ]
    restated_facts = [
        row | {"import_record_id": 20, "impressions": 7}
        for row in tables[FACTS.name][:200]
    ]
    expected = tables[REPORT.name]
    # The second run's batch ids are interleaved with those of the first.
    for run_index, facts in enumerate(
        [tables[FACTS.name], restated_facts + tables[FACTS.name][200:]]
    ):
        requests = [
            (row["seq"], row[ID_TYPE], row[ID])
            for row in tables[REQUESTS.name][run_index::2]
        ]
        batches = [batch(seq, make_message(*request)) for seq, *request in requests]
        write_file(
            tmp_path / "stream" / f"{run_index}.parquet", TRIGGER_BATCHES, batches
        )
        for _, *request in requests:
            expected = apply_request(tables | {FACTS.name: facts}, expected, *request)
        assert collect_sorted_rows(
            refresh.refresh_from_folder(spark, *paths, as_of=NOW)
        ) == as_tuples(expected)
        load_late_facts(
            Warehouse.open(spark, *paths[1:3]),
            make_df(spark, LATE_FACTS, restated_facts),
        )
    assert collect_sorted_rows(refresh.refresh_from_folder(spark, *paths)) == as_tuples(
        expected
    )


def test_late_batch_does_not_replay_triggers_processed_with_older_inputs(
    spark, tmp_path
):
    consumer = Consumer(spark, tmp_path)
    consumer.send(2, make_message("flight_id", "200"))
    assert consumer.run() == [("200", 20)]

    late_facts = [
        fact(11, day(1), 11, import_record_id=2),
        fact(21, day(1), 22, import_record_id=2),
    ]
    load_late_facts(consumer.warehouse, make_df(spark, LATE_FACTS, late_facts))
    consumer.send(1, make_message("flight_id", "100"))
    assert consumer.run() == [("100", 11), ("200", 20)]


def test_reads_source_facts_added_after_late_load(spark, tmp_path):
    consumer = Consumer(spark, tmp_path)
    late_facts = [
        fact(11, day(1), 11, import_record_id=2),
        fact(21, day(1), 22, import_record_id=2),
    ]
    load_late_facts(consumer.warehouse, make_df(spark, LATE_FACTS, late_facts))
    consumer.send(1, make_message("import_id", "2"))
    assert consumer.run() == [("100", 11), ("200", 22)]

    source_facts = [
        fact(11, day(1), 10),
        fact(11, day(2), 5, import_record_id=3),
        fact(21, day(1), 33, import_record_id=3),
    ]
    write_file(tmp_path / "in" / "raw_delivery.parquet", FACTS, source_facts)
    write_file(
        tmp_path / "in" / "import_metadata.parquet",
        IMPORT_METADATA,
        [metadata(n) for n in (1, 2, 3)],
    )
    consumer.send(2, make_message("import_id", "3"))
    assert consumer.run() == [("100", 11), ("100", 5), ("200", 33)]


def test_column_dropped_mid_stream_fails_consumer_before_writing(spark, tmp_path):
    consumer = Consumer(spark, tmp_path)
    consumer.send(1, make_message("flight_id", "100"))
    batches_df = read_stream(spark, consumer.paths[0], TRIGGER_BATCHES)
    query = refresh.start_refresh(
        batches_df, consumer.warehouse, Progress(consumer.paths[3], "1 second")
    )
    try:
        query.processAllAvailable()
        types_without_flag = {
            name: dtype for name, dtype in MAPS.types.items() if name != "is_deleted"
        }
        write_file(
            tmp_path / "in" / "maps.parquet",
            TableSpec("maps", types_without_flag),
            TWO_FLIGHTS["maps"],
        )
        consumer.send(2, make_message("flight_id", "100"))
        with pytest.raises(
            StreamingQueryException, match="SchemaError.*is_deleted is missing"
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    with pytest.raises(SchemaError):
        consumer.run()
    assert collect_sorted_rows(
        consumer.warehouse.read(REPORT).select("impressions", "is_deleted")
    ) == [(10, False)]
    assert consumer.log(refresh.BATCH_STATUS, "batch_id") == [(1,)]


def test_change_feed_matches_report_when_inputs_change_before_replay(
    spark, tmp_path, monkeypatch
):
    consumer = Consumer(spark, tmp_path)
    consumer.send(1, make_message("flight_id", "100"))

    def run():
        batches_df = read_stream(spark, consumer.paths[0], TRIGGER_BATCHES)
        refresh.start_refresh(
            batches_df, consumer.warehouse, Progress(consumer.paths[3]), publish=True
        ).awaitTermination()

    fail_once(monkeypatch, after_publishing=False)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run()
    load_late_facts(
        consumer.warehouse,
        make_df(spark, LATE_FACTS, [fact(11, day(1), 11, import_record_id=2)]),
    )
    run()
    (row,) = collect_sorted_rows(consumer.warehouse.read(REPORT))
    assert row[3] == 11
    assert collect_sorted_rows(refresh.change_feed(consumer.warehouse)) == [
        (1, 0, "inserted", *row)
    ]


def test_replaying_published_batch_does_not_double_count_facts(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, **TWO_FLIGHTS), str(tmp_path / "out")
    )

    def run():
        facts_df = warehouse.source.stream(FACTS)
        config = Progress(str(tmp_path / "progress"))
        delivery.start_running_report(facts_df, warehouse, config).awaitTermination()

    fail_once(monkeypatch, after_publishing=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run()
    run()
    totals_df = warehouse.read(delivery.RUNNING_REPORT).select(
        "flight_id", "impressions"
    )
    assert collect_sorted_rows(totals_df) == [("100", 10), ("200", 20)]
