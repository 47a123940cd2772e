"""Tests for the command-line interface."""

import pytest

from adtally.audits.inputs import INVALID_ROWS
from adtally.cli import build_parser, main
from adtally.definitions import expand_sql_references
from adtally.operators import triggers
from adtally.operators.late import PRECEDENCE_COLUMNS
from adtally.plans.report import REBUILT_REPORT
from adtally.schemas import CALENDAR, CONFLICTS, FACTS, ID, MAPS, REPORT, TableSpec
from adtally.sources.folder import read_table
from adtally.sources.warehouse import Warehouse
from adtally.streaming.monitors import announcement_lags
from tests.builders import (
    NOW,
    day,
    fact,
    mapping,
    metadata,
    make_report_row,
    write_file,
    write_tables,
)
from tests.compare import assert_matches_sql, collect_sorted_rows

TABLES = {
    "raw_delivery": [fact(11, day(1), 10, 1)],
    "import_metadata": [metadata(1)],
    "maps": [mapping("LI-100", 1, 11, day(1), day(3))],
}


@pytest.fixture
def folders(spark, tmp_path):
    return [
        "--input",
        write_tables(tmp_path / "in", **TABLES),
        "--output",
        str(tmp_path / "out"),
    ]


def test_queued_request_updates_report_and_downstream_queries(spark, tmp_path, folders):
    stream, progress, output, totals = (
        str(tmp_path / name) for name in ("stream", "progress", "out", "totals")
    )
    assert main(["queue", *folders, "--li-code", "LI-100", "--to", stream]) == 0
    assert (
        main(
            [
                "consume",
                *folders,
                "--stream",
                stream,
                "--progress",
                progress,
                "--as-of",
                str(NOW),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(read_table(spark, output, REPORT)) == [
        tuple(make_report_row(day(1), "100", 1, 10, 1).values())
    ]

    assert main(["query", "flight_totals", "--input", output, "--to", totals]) == 0
    assert spark.read.parquet(totals).first().click_rate == 0.1


def table(spec, *columns):
    return lambda warehouse: warehouse.read(spec).select(*columns or spec.columns)


def queued_ids(warehouse):
    return triggers.decode(
        warehouse.spark.read.parquet(f"{warehouse.root.path}/stream")
    ).select(ID)


# Maps each command to a reader for its output and the SQL for the expected result.
COMMANDS = {
    "rebuild": (table(REBUILT_REPORT), "FROM ${expected_delivery}"),
    "reconcile": (table(REPORT), "FROM ${reconcile}"),
    "restate": (table(REPORT), "FROM ${restate_late_data}"),
    "retract": (table(REPORT), "FROM ${retract_failed_imports}"),
    "retract --import-id 3 4": (
        table(FACTS),
        "FROM raw_delivery WHERE import_record_id NOT IN (3, 4)",
    ),
    "load-late": (
        table(FACTS, *FACTS.key, *PRECEDENCE_COLUMNS),
        "FROM ${merge_late_delivery}",
    ),
    "apply-edits": (table(REPORT), "FROM ${refresh_after_map_edits}"),
    "snapshot": (
        lambda warehouse: read_table(warehouse.spark, warehouse.root.path, MAPS),
        "FROM maps",
    ),
    "validate": (
        lambda warehouse: warehouse.read(INVALID_ROWS)
        .groupBy("table_name", "rule")
        .count(),
        "SELECT table_name, rule, n_rows AS count FROM ${validate_inputs} WHERE n_rows > 0",
    ),
    "repair": (table(REPORT), "FROM ${dedupe_target}"),
    "complete-calendar": (table(CALENDAR), "SELECT report_date FROM ${date_spine}"),
    "rebuild-conflicts": (table(CONFLICTS), "FROM ${detect_alignment_conflicts}"),
    "backfill --to {out}/stream": (
        queued_ids,
        "SELECT flight_id AS processing_id FROM ${plan_backfill}",
    ),
    "follow screening --progress {out}/progress; resend --to {out}/stream": (
        queued_ids,
        "SELECT processing_id FROM ${skipped_requests}",
    ),
    "export --to {out}/files": (
        lambda warehouse: warehouse.spark.read.parquet(f"{warehouse.root.path}/files"),
        "SELECT * EXCLUDE (row_no) FROM ${export_newest_first}",
    ),
    "follow announcements --progress {out}/progress": (
        announcement_lags,
        "FROM ${stream_import_trigger_lag}",
    ),
    "index; refresh": (table(REPORT), "FROM ${apply_trigger_batch}"),
}


@pytest.mark.parametrize("commands", COMMANDS)
def test_command_output_matches_expected_sql(
    spark, messy_dir, tmp_path, ahead, commands
):
    def run_and_verify(commands):
        output_dir = str(tmp_path / str(list(COMMANDS).index(commands)))
        for command in map(str.split, commands.format(out=output_dir).split(";")):
            args = [*command, "--input", messy_dir, "--output", output_dir]
            accepts_as_of = "as_of" in build_parser().parse_args(args)
            assert main(args + ["--as-of", str(NOW)] * accepts_as_of) == 0
        read_output, sql = COMMANDS[commands]
        return assert_matches_sql(
            read_output(Warehouse.open(spark, messy_dir, output_dir)),
            messy_dir,
            expand_sql_references(sql),
        )

    assert ahead(run_and_verify) > 0


def test_refresh_prints_rejected_requests(folders, capsys):
    assert main(["refresh", *folders, "--import-id", "1", "one"]) == 0
    assert "bad_import_id" in capsys.readouterr().out


def test_refresh_fails_on_missing_column_before_writing(tmp_path, folders, capsys):
    types_without_flag = {
        name: dtype for name, dtype in MAPS.types.items() if name != "is_deleted"
    }
    write_file(
        tmp_path / "in" / "maps.parquet",
        TableSpec("maps", types_without_flag),
        TABLES["maps"],
    )
    assert main(["refresh", *folders, "--flight-id", "100"]) == 1
    assert "is_deleted is missing" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 100
    assert all(line.endswith(".") for line in lines)
