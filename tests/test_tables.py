"""Tests for reading input tables and publishing output tables."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.audits import inputs
from adtally.operators import triggers
from adtally.plans import backfill, corrections, report, upkeep
from adtally.plans.inputs import read_inputs
from adtally.schemas import (
    FACTS,
    ID,
    ID_TYPE,
    LATE_FACTS,
    MAPS,
    REPORT,
    TRIGGER_BATCHES,
    TableSpec,
)
from adtally.sources import tables
from adtally.sources.files import Location
from adtally.sources.folder import ParquetFolder, read_table
from adtally.sources.scratch import ScratchDir, get_checkpoint_dir
from adtally.sources.source import SchemaError
from adtally.sources.tables import Epoch, Log, Table
from adtally.sources.warehouse import Warehouse
from tests.builders import NOW, day, fact, make_df, write_file, write_tables
from tests.compare import collect_sorted_rows

COUNTERS = TableSpec("counters", {"name": "string", "n": "bigint"}, bucket_by="name")


def make_counters_df(spark, **values):
    return make_df(
        spark, COUNTERS, [{"name": name, "n": n} for name, n in values.items()]
    )


@pytest.fixture
def table(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)), COUNTERS, buckets=8)
    table.replace(make_counters_df(spark, a=1, b=2, c=3, d=4))
    return table


def test_update_rewrites_only_affected_bucket_and_preserves_reader_snapshot(
    spark, table
):
    before_df = table.read()
    original_folders = set(table.folders())
    table.update(
        lambda df: df.union(make_counters_df(spark, a=10)),
        near=make_counters_df(spark, a=0),
    )
    assert sorted(table.read().collect()) == [
        ("a", 1),
        ("a", 10),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    assert len(original_folders) > 1
    assert len(set(table.folders()) - original_folders) == 1
    assert before_df.count() == 4


def test_update_can_empty_a_bucket(spark, table):
    table.update(lambda df: df.filter("name <> 'a'"), near=make_counters_df(spark, a=0))
    assert collect_sorted_rows(table.read()) == [("b", 2), ("c", 3), ("d", 4)]


def test_incremental_update_rebuckets_oversized_table(spark, tmp_path, monkeypatch):
    table = Table(Location(spark, str(tmp_path)), COUNTERS)
    table.replace(spark.range(500).selectExpr("STRING(id) AS name", "id AS n"))
    original_bucket_count = len(table.folders())
    monkeypatch.setattr(tables, "BUCKET_BYTES", 500)
    table.update(lambda df: df, near=make_counters_df(spark, a=0))
    assert len(table.folders()) > original_bucket_count
    assert table.read().count() == 500
    assert ("7", 7) in collect_sorted_rows(
        table.read(near=make_counters_df(spark, **{"7": 0}))
    )


def test_failed_write_or_audit_leaves_table_unchanged(table):
    def failing_audit(df):
        raise ValueError(f"{df.count()} rows")

    with pytest.raises(Exception, match="stopped for the test"):
        table.update(
            lambda df: df.withColumn(
                "n", F.raise_error("stopped for the test").cast("bigint")
            )
        )
    with pytest.raises(ValueError, match="8 rows"):
        table.update(lambda df: df.union(df), audit=failing_audit)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]


def test_writes_are_idempotent_per_epoch(spark, table, tmp_path):
    log = Log(Location(spark, str(tmp_path / "log")), COUNTERS)
    assert log.read().isEmpty()
    for epoch in (Epoch("one", 0), Epoch("one", 0), Epoch("two", 0), Epoch("one", 1)):
        table.update(lambda df: df.withColumn("n", F.col("n") + 10), epoch=epoch)
        log.append(make_counters_df(spark, a=1), epoch)
    assert collect_sorted_rows(table.read())[0] == ("a", 31)
    assert log.read().count() == 3


def test_update_fails_instead_of_overwriting_concurrent_write(spark, table):
    def simulate_concurrent_write(df):
        Table(table.root, COUNTERS).replace(make_counters_df(spark, z=0))
        return df

    with pytest.raises(RuntimeError, match="one writer at a time"):
        table.update(simulate_concurrent_write)
    assert collect_sorted_rows(table.read()) == [("z", 0)]


def test_update_rewrites_only_affected_date_partitions(spark, tmp_path):
    table = Table(Location(spark, str(tmp_path)), replace(REPORT, day_by="date"))
    table.replace(
        make_df(
            spark,
            REPORT,
            [{"date": day(n), "flight_id": str(n % 3)} for n in range(12)] + [{}],
        )
    )
    original_folders = set(table.folders())
    new_df = make_df(
        spark, REPORT, [{"date": day(3), "flight_id": str(n)} for n in range(50)]
    )
    table.update(lambda df: df.union(new_df), near=new_df)
    assert (
        len(original_folders),
        len(set(table.folders()) - original_folders),
        table.read().count(),
    ) == (13, 1, 63)


def test_retention_bounds_storage_across_micro_batches_and_keeps_files_from_other_runs(
    spark, tmp_path
):
    roots = [Location(spark, str(tmp_path / name)) for name in ("table", "log")]
    Table(roots[0], COUNTERS).replace(make_counters_df(spark, a=0))
    existing_paths = set(tmp_path.rglob("*"))
    table = Table(roots[0], COUNTERS)
    log = Log(roots[1], COUNTERS)
    new_df = make_counters_df(spark, a=1)
    path_counts = []
    for batch_id in range(2 * tables.RETAINED_VERSIONS):
        table.update(
            lambda df: df.union(new_df), near=new_df, epoch=Epoch("one", batch_id)
        )
        log.append(new_df, Epoch("one", batch_id))
        path_counts.append(len(list(tmp_path.rglob("*"))))
    assert len(set(path_counts[tables.RETAINED_VERSIONS :])) == 1
    assert (table.read().count(), log.read().count()) == (
        len(path_counts) + 1,
        len(path_counts),
    )
    assert existing_paths <= set(tmp_path.rglob("*"))


def test_log_rolls_over_full_segment_and_overwrites_replayed_entry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SEGMENT_BYTES", 1)
    log = Log(Location(spark, str(tmp_path)), COUNTERS)
    for batch_id, n in ((0, 1), (1, 2), (1, 3)):
        log.append(make_counters_df(spark, a=n), Epoch("one", batch_id))
    assert (len(log.folders()), collect_sorted_rows(log.read())) == (
        2,
        [("a", 1), ("a", 3)],
    )


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch = ScratchDir(spark)
    saved_df = other_scratch.save(make_counters_df(spark, a=1))
    with ScratchDir(spark) as scratch:
        assert scratch.save(saved_df).count() == 1
        assert scratch.path.startswith(get_checkpoint_dir(spark))
    assert not scratch.exists()
    assert saved_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize(
    ("types", "complaint"),
    [
        ({"li_code": "string"}, "is_deleted is missing"),
        (MAPS.types | {"vendor_id": "bigint"}, "vendor_id is bigint"),
    ],
)
def test_snapshot_writes_nothing_on_schema_mismatch(spark, tmp_path, types, complaint):
    warehouse = Warehouse.open(spark, write_tables(tmp_path), str(tmp_path / "out"))
    write_file(tmp_path / "maps.parquet", TableSpec("maps", types), [])
    with pytest.raises(SchemaError, match=complaint):
        upkeep.take_snapshot(warehouse)
    assert not (tmp_path / "out").exists()


def test_snapshot_overwrites_previous_snapshot_and_is_readable_as_input(
    spark, messy_dir, tmp_path
):
    warehouse = Warehouse.open(spark, messy_dir, str(tmp_path))
    upkeep.take_snapshot(warehouse)
    upkeep.take_snapshot(warehouse)
    for spec in (FACTS, REPORT):
        assert collect_sorted_rows(
            read_table(spark, str(tmp_path), spec)
        ) == collect_sorted_rows(read_table(spark, messy_dir, spec))

    single_import_df = warehouse.read(FACTS).filter("import_record_id = 3")
    bucket_df = warehouse.table(FACTS).read(near=single_import_df)
    assert bucket_df.filter("import_record_id = 3").count() == single_import_df.count()
    assert bucket_df.count() < warehouse.read(FACTS).count()


def test_late_facts_are_upserted_as_whole_rows(spark, tmp_path):
    source = ParquetFolder(
        spark,
        write_tables(tmp_path, raw_delivery=[fact(1, day(1), 10), fact(2, day(1), 20)]),
    )
    warehouse = Warehouse(source, str(tmp_path / "out"), buckets=16)
    for import_id in (2, 3, 3, 1):
        late_facts = [
            fact(
                1, day(1), None, import_record_id=import_id, ad=f"version {import_id}"
            ),
            fact(3, None, 1, ad_id=None),
        ]
        corrections.load_late_facts(warehouse, make_df(spark, LATE_FACTS, late_facts))
    facts_df = warehouse.read(FACTS).select(
        "placement_id", "import_record_id", "impressions", "ad"
    )
    assert collect_sorted_rows(facts_df) == [
        (1, 3, None, "version 3"),
        (2, 1, 20, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(corrections.QUARANTINED_FACTS).select("missing_columns")
    ) == [("ad_id,date",)]


def test_invalid_row_is_recorded_once_per_violated_rule(spark, tmp_path):
    warehouse = Warehouse.open(
        spark,
        write_tables(tmp_path, raw_delivery=[fact(7, day(1), -1)]),
        str(tmp_path / "out"),
    )
    inputs.validate(warehouse, warehouse.source.read(LATE_FACTS))
    rows = warehouse.read(inputs.INVALID_ROWS).collect()
    assert sorted(row.rule for row in rows) == [
        "clicks_over_impressions",
        "negative_count",
        "no_metadata",
    ]
    assert {json.loads(row.row_json)["placement_id"] for row in rows} == {7}


def test_exported_files_are_ordered_by_row_number(spark, messy_dir, tmp_path):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    numbered_rows = sorted(
        report.export_report(
            read_inputs(no_coalesce_session, messy_dir), str(tmp_path / "out")
        ).collect()
    )
    files = sorted((tmp_path / "out").glob("*.parquet"))
    assert len(files) > 1
    assert [row.row_no for row in numbered_rows] == list(
        range(1, len(numbered_rows) + 1)
    )
    exported_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert [row[1:] for row in numbered_rows] == exported_rows


def test_each_backfill_appends_one_trigger_per_stale_flight(spark, messy_dir, tmp_path):
    warehouse = Warehouse.open(spark, messy_dir, str(tmp_path / "out"))
    first_df, second_df = (
        backfill.queue_backfill(warehouse, str(tmp_path / "stream"), NOW)
        for _ in range(2)
    )
    queued_df = triggers.decode(
        spark.read.schema(TRIGGER_BATCHES.ddl).parquet(str(tmp_path / "stream"))
    )
    assert collect_sorted_rows(queued_df.select(ID_TYPE, ID)) == collect_sorted_rows(
        first_df.union(second_df).select(F.lit("flight_id"), "flight_id")
    )
    assert sorted(row.batch_id for row in queued_df.collect()) == list(
        range(1, 1 + 2 * first_df.count())
    )
