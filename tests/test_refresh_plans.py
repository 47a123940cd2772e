"""Tests that a refresh limits shuffles of large tables and avoids task skew when broadcast joins are disabled."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from adtally.operators import joins, pruning
from adtally.operators.triggers import validate
from adtally.plans import previews, refresh
from adtally.schemas import ID, ID_TYPE, REPORT, REQUESTS
from adtally.sources.scratch import ScratchDir
from adtally.sources.warehouse import Warehouse
from adtally.streaming.queries import stream_change_feed, stream_refresh_quarantine
from tests.builders import (
    NOW,
    batch,
    day,
    fact,
    make_df,
    mapping,
    make_message,
    metadata,
    make_report_row,
    make_requests,
    write_tables,
)
from tests.compare import collect_sorted_rows

# Flight 1 delivers 40 creatives on one day. Its report has three duplicate rows for a key with no source facts.
ONE_FLIGHT = {
    "raw_delivery": [fact(n, day(1), n) for n in range(40)],
    "import_metadata": [metadata(1)],
    "maps": [mapping("LI-1", n, n, day(1), day(2)) for n in range(40)],
    REPORT.name: [make_report_row(day(1), "1", 99, 5, 0, time_zone=None)] * 3,
}


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def count_shuffles(dfs, *columns):
    """Count the shuffle exchanges in the physical plans whose input includes all the given columns."""
    explain = dfs[0]._sc._jvm.PythonSQLUtils.explainString
    plans = "".join(explain(df._jdf.queryExecution(), "formatted") for df in dfs)
    exchange_inputs = re.findall(r"\) Exchange\nInput(.*)", plans)
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", input_columns))
        for input_columns in exchange_inputs
    )


def prepare_refresh(warehouse, *request_pairs):
    triggers_df = validate(
        make_df(warehouse.spark, REQUESTS, make_requests(*request_pairs))
    )
    return refresh.Refresh.prepare(
        warehouse.inputs(), triggers_df, ScratchDir(warehouse.spark)
    )


def test_change_feed_distributes_flight_with_many_triggers_across_tasks(
    unbroadcast, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 200)
    warehouse = Warehouse.open(unbroadcast, write_tables(tmp_path, **ONE_FLIGHT))
    refresh_run = prepare_refresh(warehouse, *[("flight_id", "1")] * 50)
    feed_df = refresh_run.feed(warehouse.table(REPORT), refresh_run.changes(NOW))
    assert collect_sorted_rows(feed_df.groupBy("action").count()) == [
        ("deleted", 50 * 3),
        ("inserted", 50 * 40),
    ]
    assert (
        max(
            size
            for _, size in feed_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 50 * 43 / 4
    )


def test_change_feed_identifies_records_by_batch_and_position_without_seq(
    spark, tmp_path, written
):
    batches = [batch(7, make_message("flight_id", "1"), make_message("import_id", "1"))]
    feed_df = stream_change_feed(
        spark, write_tables(tmp_path, **ONE_FLIGHT, trigger_batches=batches)
    )
    counts = collect_sorted_rows(feed_df.groupBy("batch_id", "pos", "action").count())
    assert counts == [
        (7, 0, "deleted", 3),
        (7, 0, "inserted", 40),
        (7, 1, "inserted", 40),
    ]
    (written_feed_df,) = [df for df in written if "action" in df.columns]
    assert "seq" not in written_feed_df.columns


def test_prunes_facts_when_ids_exceed_pushdown_limit(
    unbroadcast, tmp_path, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_PUSHED_IDS", 0)
    facts = [
        fact(1, day(1), 1),
        fact(1, day(3), 2),
        fact(77, day(1), 3),
        fact(78, day(9), 4, import_record_id=2),
    ]
    inputs = Warehouse.open(
        unbroadcast, write_tables(tmp_path, **ONE_FLIGHT | {"raw_delivery": facts})
    ).inputs()
    ids_df = make_df(
        unbroadcast, REQUESTS, make_requests(("flight_id", "1"), ("import_id", "2"))
    ).select(ID_TYPE, ID)
    selection = pruning.build_fact_selection(
        inputs.maps, ids_df, ScratchDir(unbroadcast)
    )
    pruned_df = selection.facts(inputs.facts)
    assert collect_sorted_rows(pruned_df.select("impressions")) == [(1,), (4,)]
    assert "NestedLoop" not in pruned_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(
        selection.of_imports(inputs.facts).select("impressions")
    ) == [(4,)]
    assert collect_sorted_rows(
        selection.overlapping(pruning.get_date_spans(inputs.facts))
    ) == [(1, day(1), day(3))]


def test_publish_changes_upserts_and_repartitions_in_one_shuffle(
    spark, tmp_path, written
):
    (stale_row, *_), unchanged_rows = (
        ONE_FLIGHT[REPORT.name],
        [make_report_row(day(1), "2", None, 7, 0)] * 2,
    )
    warehouse = Warehouse.open(
        spark,
        write_tables(
            tmp_path, **{REPORT.name: [stale_row, stale_row, *unchanged_rows]}
        ),
    )
    upserts_df = make_df(spark, REPORT, [stale_row | {"impressions": 6}])
    refresh.publish_changes(
        warehouse, refresh.Changes(upserts_df, upserts_df.select("flight_id"), NOW)
    )
    assert collect_sorted_rows(
        warehouse.read(REPORT).select("flight_id", "impressions")
    ) == [("1", 6), ("2", 7), ("2", 7)]
    assert count_shuffles(written, "date", "creative_id") == 1
    assert not any(
        "LeftAnti" in df._jdf.queryExecution().executedPlan().toString()
        for df in written
    )


def test_computing_changes_shuffles_delivery_data_five_times(
    unbroadcast, tmp_path, written
):
    warehouse = Warehouse.open(unbroadcast, write_tables(tmp_path, **ONE_FLIGHT))
    changes = prepare_refresh(
        warehouse, ("import_id", "1"), ("li_code", "LI-1"), ("flight_id", "1")
    ).changes(NOW)
    assert sorted(row.impressions for row in changes.writes.collect()) == list(
        range(40)
    )
    assert (
        count_shuffles(written, "date", "impressions")
        + count_shuffles(written, "date", "sum")
        == 5
    )


def test_consumer_does_not_shuffle_unused_record_fields(unbroadcast, tmp_path, written):
    batches = [batch(1, "made-up garbage", make_message("flight_id", "1"))]
    report_df = stream_refresh_quarantine(
        unbroadcast, write_tables(tmp_path, **ONE_FLIGHT, trigger_batches=batches)
    )
    assert collect_sorted_rows(report_df.groupBy("is_deleted").count()) == [
        (False, 40),
        (True, 3),
    ]
    assert count_shuffles(written, "data") > 0
    assert [
        count_shuffles(written, name)
        for name in ("sequence_number", "partition_key", "arrived_at")
    ] == [0, 0, 0]


def test_read_sets_count_report_rows_without_per_request_shuffle(unbroadcast, tmp_path):
    inputs = Warehouse.open(unbroadcast, write_tables(tmp_path, **ONE_FLIGHT)).inputs()
    requests = make_requests(
        ("import_id", "1"), ("import_id", "01"), ("li_code", "LI-1"), ("flight_id", "1")
    )
    read_sets_df = previews.read_sets(
        inputs,
        make_df(unbroadcast, REQUESTS, requests).select(ID_TYPE, ID),
        ScratchDir(unbroadcast),
    )
    assert count_shuffles([read_sets_df], ID_TYPE, "creative_rtb_id") == 0
    assert (
        collect_sorted_rows(read_sets_df.select("n_facts", "n_expected"))
        == [(40, 40)] * 4
    )
