"""Tests for the warehouse's correction overlays, file pruning and input schema validation."""

import re
from dataclasses import replace

import pytest

from adtally.operators import pruning
from adtally.plans import corrections, refresh, report, upkeep
from adtally.schemas import (
    FACTS,
    ID,
    ID_TYPE,
    IMPORT_LOG,
    LATE_FACTS,
    MAP_EDITS,
    MAPS,
    REPORT,
    REQUESTS,
)
from adtally.sources.folder import ParquetFolder
from adtally.sources.source import SchemaError
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    day,
    fact,
    make_df,
    mapping,
    metadata,
    make_report_row,
    make_requests,
    write_file,
    write_tables,
)
from tests.compare import collect_sorted_rows

# Forty weekly imports. Each has one fact for its own flight's placement and one for a placement shared by all flights.
WEEKS = range(1, 41)
MANY_IMPORTS = {
    "raw_delivery": [
        fact(placement, day(7 * n), n, import_record_id=n)
        for n in WEEKS
        for placement in (n, 99)
    ],
    "import_metadata": [metadata(n) for n in WEEKS],
    "maps": [
        mapping(f"LI-{n}", 1, placement, day(7 * n), day(7 * n + 6))
        for n in WEEKS
        for placement in (n, 99)
    ],
}


def summary(warehouse):
    return collect_sorted_rows(
        warehouse.read(REPORT).select("flight_id", "impressions", "is_deleted")
    )


def drop_spec_column(spec, column):
    return replace(
        spec,
        types={name: dtype for name, dtype in spec.types.items() if name != column},
    )


def test_refresh_from_snapshot_prunes_unneeded_files(spark, tmp_path, scratch):
    source = ParquetFolder(spark, write_tables(tmp_path, **MANY_IMPORTS))
    warehouse = Warehouse(source, str(tmp_path / "out"), buckets=32)
    upkeep.take_snapshot(warehouse)
    assert len(warehouse.read(FACTS).inputFiles()) > 16

    scanned_files = set()
    for id_type, value in (("flight_id", 5), ("import_id", 9)):
        ids_df = refresh.build_requests(spark, id_type, value).select(ID_TYPE, ID)
        (file,) = warehouse.facts_near(
            pruning.build_fact_selection(warehouse.read(MAPS), ids_df, scratch)
        ).inputFiles()
        scanned_files.add(file)
    assert len(scanned_files) == 2
    refresh.apply_requests(
        warehouse,
        make_df(spark, REQUESTS, make_requests(("flight_id", "5"), ("import_id", "9"))),
        NOW,
    )
    assert summary(warehouse) == [("5", 10, False), ("9", 18, False)]


def test_unindexed_files_are_read_and_newer_facts_override_older_corrections(
    spark, tmp_path
):
    def write_partition(import_id, *facts):
        path = (
            tmp_path
            / "raw_delivery.parquet"
            / f"import_record_id={import_id}"
            / f"report {import_id}.parquet"
        )
        write_file(path, drop_spec_column(FACTS, "import_record_id"), list(facts))

    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, **MANY_IMPORTS), str(tmp_path / "out")
    )
    (tmp_path / "raw_delivery.parquet").unlink()
    write_partition(1, fact(1, day(7), 1))
    write_partition(3, fact(2, day(14), 30))
    warehouse.index_facts()
    write_partition(4, fact(1, day(8), 4))
    corrections.load_late_facts(
        warehouse,
        make_df(spark, LATE_FACTS, [fact(2, day(14), 20, import_record_id=2)]),
    )
    refresh.apply_requests(
        warehouse,
        make_df(spark, REQUESTS, make_requests(("flight_id", "1"), ("import_id", "2"))),
        NOW,
    )
    assert summary(warehouse) == [("1", 1, False), ("1", 4, False)]


def test_merging_late_facts_does_not_shuffle_unaffected_facts(
    unbroadcast, samples, tmp_path
):
    warehouse = Warehouse.open(unbroadcast, str(samples / "sf0.01"), str(tmp_path))
    late_facts_df = warehouse.source.read(LATE_FACTS)
    corrections.load_late_facts(warehouse, late_facts_df)
    assert not (tmp_path / FACTS.name).exists()

    merged_df = warehouse.read(FACTS).select("impressions")
    merged_df.collect()
    plan = merged_df._sc._jvm.PythonSQLUtils.explainString(
        merged_df._jdf.queryExecution(), "formatted"
    )
    shuffled_row_count = sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan
            ),
        )
    )
    assert 0 < shuffled_row_count <= 3 * late_facts_df.count() < merged_df.count() / 5


def test_reads_source_mappings_added_after_edits(spark, tmp_path):
    first_mapping, second_mapping = (
        mapping(f"LI-{n}", 1, n, day(1), day(2)) for n in (1, 2)
    )
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, maps=[first_mapping]), str(tmp_path / "out")
    )
    corrections.load_map_edits(
        warehouse,
        make_df(spark, MAP_EDITS, [first_mapping | {"edit_id": 1, "is_deleted": True}]),
    )
    write_file(tmp_path / "maps.parquet", MAPS, [first_mapping, second_mapping])
    assert collect_sorted_rows(
        warehouse.read(MAPS).select("li_code", "is_deleted")
    ) == [("LI-1", True), ("LI-2", False)]


@pytest.mark.parametrize(
    "job",
    [
        report.rebuild_report,
        report.reconcile_report,
        lambda warehouse, as_of: refresh.refresh_flights(warehouse, "1", as_of),
        lambda warehouse, as_of: corrections.restate(
            warehouse, warehouse.source.read(LATE_FACTS), as_of
        ),
        lambda warehouse, as_of: corrections.apply_map_edits(
            warehouse, warehouse.source.read(MAP_EDITS), as_of
        ),
        lambda warehouse, as_of: corrections.retract_imports(
            warehouse, warehouse.read(FACTS), as_of
        ),
    ],
    ids=["rebuild", "reconcile", "refresh", "restate", "edit", "retract"],
)
def test_job_writes_nothing_if_an_input_file_is_missing_a_column(spark, tmp_path, job):
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, **MANY_IMPORTS), str(tmp_path / "out")
    )
    (tmp_path / "maps.parquet").unlink()
    for file_index, spec in enumerate(
        [MAPS, drop_spec_column(MAPS, "is_deleted"), MAPS]
    ):
        write_file(
            tmp_path / "maps.parquet" / f"{file_index}.parquet",
            spec,
            MANY_IMPORTS["maps"][file_index::3],
        )
    with pytest.raises(SchemaError, match="1.parquet: is_deleted is missing"):
        job(warehouse, NOW)
    assert not (tmp_path / "out").exists()


def test_retraction_recovers_from_failure_before_each_write(
    spark, tmp_path, monkeypatch
):
    tables = {
        "import_records": [
            {"id": 1, "status": "FAILED"},
            {"id": 2, "status": "failed"},
        ],
        "raw_delivery": [
            fact(1, day(7), 1),
            fact(2, day(14), 20),
            fact(2, day(14), 5, import_record_id=2, ad_id=2),
        ],
        REPORT.name: [
            make_report_row(day(7 * n), str(n), 1, 100 * n, 0) for n in (1, 2, 3)
        ],
    }
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, **MANY_IMPORTS | tables), str(tmp_path / "out")
    )
    original_publish = Table._publish
    pending_failures = ["retracted_imports", REPORT.name]

    def failing_publish(self, version):
        if pending_failures and self.spec.name == pending_failures[0]:
            raise OSError(f"{pending_failures.pop(0)} stopped for the test")
        original_publish(self, version)

    monkeypatch.setattr(Table, "_publish", failing_publish)
    failed_imports_df = corrections.find_failed_imports(warehouse.read(IMPORT_LOG))
    while pending_failures:
        with pytest.raises(OSError, match="stopped for the test"):
            corrections.retract_imports(warehouse, failed_imports_df, NOW)
    assert corrections.retract_imports(warehouse, failed_imports_df, NOW).isEmpty()
    assert summary(warehouse) == [("1", 100, True), ("2", 5, False), ("3", 300, False)]
    assert collect_sorted_rows(
        warehouse.read(corrections.RETRACTED_FACTS).select("impressions")
    ) == [(1,), (20,)]
    assert collect_sorted_rows(warehouse.read(FACTS).select("impressions")) == [(5,)]


def test_all_request_types_publish_changes_by_seq(spark, tmp_path):
    stale_row = make_report_row(day(1), "1", 7, 70, 0, time_zone=None)
    stored_rows = [
        stale_row,
        stale_row | {"is_deleted": True},
        stale_row | {"provider": "other"},
    ]
    warehouse = Warehouse.open(
        spark, write_tables(tmp_path, **MANY_IMPORTS, **{REPORT.name: stored_rows})
    )
    requests = make_requests(
        ("import_id", "1"),
        ("li_code", "XX-1"),
        ("import_id", "one"),
        ("flight_id", "1"),
    )
    refresh.apply_requests(
        warehouse, make_df(spark, REQUESTS, requests), NOW, publish=True
    )
    changes_df = (
        warehouse.log(refresh.REQUEST_CHANGES)
        .read()
        .select("seq", "action", "creative_id", "impressions")
    )
    assert collect_sorted_rows(changes_df) == [
        (0, "inserted", "1", 2),
        (1, "deleted", "1", None),
        *[(1, "deleted", "7", None)] * 2,
        *[(3, "deleted", "7", None)] * 2,
        (3, "inserted", "1", 2),
    ]
