"""The command line: one subcommand per job. ``python -m adtally --help`` lists them."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.audits import conflicts, inputs
from adtally.catalog import named_queries
from adtally.operators.events import RECORD_KEY, parse_event_batches
from adtally.plans import backfill, corrections, database, refresh, report, upkeep
from adtally.schemas import (
    FACTS,
    ID_TYPES,
    IMPORT_LOG,
    LATE_FACTS,
    MAP_EDITS,
    REQUESTS,
    TRIGGER_BATCHES,
    TRIGGER_EVENTS,
    TableSpec,
)
from adtally.session import build_session
from adtally.sources.database import Database
from adtally.sources.folder import ParquetFolder, read_stream, read_table
from adtally.sources.source import SchemaError
from adtally.sources.warehouse import Warehouse
from adtally.streaming import delivery, events, monitors
from adtally.streaming.refresh import (
    OnError,
    build_retry_requests,
    start_database_refresh,
    start_refresh,
    start_screening,
)
from adtally.streaming.runner import Progress

type Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Each stream job other than the refresh, with the tables that it follows.
STREAM_JOBS: dict[str, tuple[Callable[..., StreamingQuery], tuple[TableSpec, ...]]] = {
    "screening": (start_screening, (TRIGGER_BATCHES,)),
    "running-report": (delivery.start_running_report, (FACTS,)),
    "corrections": (delivery.start_corrections, (LATE_FACTS,)),
    "rates": (monitors.start_rates, (TRIGGER_BATCHES,)),
    "alarms": (monitors.start_alarms, (TRIGGER_BATCHES,)),
    "bursts": (monitors.start_bursts, (TRIGGER_BATCHES,)),
    "redeliveries": (monitors.start_redeliveries, (TRIGGER_BATCHES,)),
    "announcements": (monitors.start_announcements, (IMPORT_LOG, TRIGGER_BATCHES)),
}


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(ParquetFolder(spark, args.input), args.output, args.buckets)


def _read_input_table(
    spark: SparkSession, args: Namespace, spec: TableSpec
) -> DataFrame:
    return read_table(spark, args.input, spec)


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    for id_type in ID_TYPES:
        if ids := getattr(args, id_type):
            return refresh.build_requests(spark, id_type, ids)
    return _read_input_table(spark, args, REQUESTS)


def _as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(UTC)


def _database(spark: SparkSession, args: Namespace) -> Database:
    return Database(spark, **json.loads(args.database.read_text()))


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Compute the whole report from the inputs and publish it as expected_delivery."""
    report.rebuild_report(_warehouse(spark, args), _as_of(args))


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring every flight of the stored report up to date; shows the flights left out."""
    return report.reconcile_report(_warehouse(spark, args), _as_of(args))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh line items, flights or imports; shows the rejected requests."""
    return refresh.apply_requests(
        _warehouse(spark, args), _read_requests(spark, args), _as_of(args), args.feed
    )


def _refresh_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the report inside a relational database; shows the rejected requests."""
    return database.apply_requests(
        _database(spark, args),
        _read_requests(spark, args),
        _as_of(args),
        args.per_transaction,
    )


def _load_late(spark: SparkSession, args: Namespace) -> None:
    """Upsert late and corrected facts without refreshing anything."""
    corrections.load_late_facts(
        _warehouse(spark, args), _read_input_table(spark, args, LATE_FACTS)
    )


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert late and corrected facts and refresh their flights; shows the flights that failed."""
    return corrections.restate(
        _warehouse(spark, args),
        _read_input_table(spark, args, LATE_FACTS),
        _as_of(args),
    )


def _apply_edits(spark: SparkSession, args: Namespace) -> None:
    """Upsert mapping edits and refresh their line items."""
    corrections.apply_map_edits(
        _warehouse(spark, args), _read_input_table(spark, args, MAP_EDITS), _as_of(args)
    )


def _retract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Back out the facts of failed imports and refresh their flights; shows the flights that failed."""
    warehouse = _warehouse(spark, args)
    if args.import_id:
        imports = spark.createDataFrame(pa.table({"import_record_id": args.import_id}))
    else:
        imports = corrections.find_failed_imports(warehouse.read(IMPORT_LOG))
    return corrections.retract_imports(warehouse, imports, _as_of(args))


def _index(spark: SparkSession, args: Namespace) -> None:
    """Index the new fact files, so that refreshes open only those that they need."""
    _warehouse(spark, args).index_facts()


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reduce the stored report to one row per key."""
    report.repair_report(_warehouse(spark, args))


def _snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the source tables, from the input folder or a database, into the output folder."""
    source = (
        _database(spark, args) if args.database else ParquetFolder(spark, args.input)
    )
    return upkeep.take_snapshot(Warehouse(source, args.output, args.buckets))


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set aside the input rows that break a rule; shows their counts."""
    return inputs.validate(
        _warehouse(spark, args), _read_input_table(spark, args, LATE_FACTS)
    )


def _complete_calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Close the calendar's gaps; shows the added days."""
    return upkeep.complete_calendar(_warehouse(spark, args)).filter("added")


def _rebuild_conflicts(spark: SparkSession, args: Namespace) -> None:
    """Replace the conflict register by the one that the mappings call for."""
    conflicts.rebuild_register(_warehouse(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the creative-level report to a new folder, newest day first."""
    report.export_report(_warehouse(spark, args).inputs(), args.to)


def _queue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put refresh requests on the trigger stream; shows the rejected ones."""
    return backfill.queue_requests(
        _warehouse(spark, args), _read_requests(spark, args), args.to, _as_of(args)
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Put a refresh of every outdated flight on the trigger stream."""
    return backfill.queue_backfill(_warehouse(spark, args), args.to, _as_of(args))


def _resend(spark: SparkSession, args: Namespace) -> None:
    """Put the refreshes that the consumer skipped, and has not done since, back on the trigger stream."""
    warehouse = _warehouse(spark, args)
    backfill.queue_requests(
        warehouse, build_retry_requests(warehouse), args.to, _as_of(args)
    )


def _read_input_stream(
    spark: SparkSession, args: Namespace, spec: TableSpec, path: str | None
) -> DataFrame:
    return read_stream(
        spark,
        path or ParquetFolder(spark, args.input).path_of(spec),
        spec,
        args.max_files,
    )


def _read_trigger_events(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "json":
        return events.read_event_files(
            spark, args.stream or f"{args.input}/{TRIGGER_EVENTS.name}", args.max_files
        )
    return _read_input_stream(spark, args, TRIGGER_EVENTS, args.stream)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Land raw JSON events as trigger batches in the output folder, and set bad ones aside."""
    progress = Progress(args.progress, args.interval)
    events.start_landing(
        _read_trigger_events(spark, args),
        _warehouse(spark, args),
        progress,
        args.record_key,
    ).awaitTermination()


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Keep the report, in the output folder or in a database, current from the trigger stream."""
    if args.format == "batches":
        batches = _read_input_stream(spark, args, TRIGGER_BATCHES, args.stream)
    else:
        batches = parse_event_batches(
            _read_trigger_events(spark, args), args.record_key
        )
    settings = (Progress(args.progress, args.interval), args.on_error, args.as_of)
    if args.database:
        query = start_database_refresh(
            batches,
            _database(spark, args),
            args.output,
            *settings,
            args.per_transaction,
        )
    else:
        query = start_refresh(batches, _warehouse(spark, args), *settings, args.feed)
    query.awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run a stream monitor, or keep totals current from a stream of facts."""
    start, specs = STREAM_JOBS[args.job]
    streams = [
        _read_input_stream(
            spark, args, spec, args.stream if spec is specs[-1] else None
        )
        for spec in specs
    ]
    start(
        *streams, _warehouse(spark, args), Progress(args.progress, args.interval)
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query over the input folder, and show or save its result."""
    result = named_queries()[args.name](spark, args.input)
    return result.write.parquet(args.to) if args.to else result


def _build_parent_parser(*flags: str, **settings: object) -> ArgumentParser:
    """A parser with one argument, to be shared among subcommands."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **settings)
    return parser


def build_parser() -> ArgumentParser:
    source = _build_parent_parser(
        "--input",
        default=".",
        metavar="DIR",
        help="folder of input tables; it is never changed",
    )
    folders = [
        source,
        _build_parent_parser(
            "--output",
            required=True,
            metavar="DIR",
            help="folder in which the jobs keep their tables",
        ),
        _build_parent_parser(
            "--buckets", type=int, help="buckets of a new table (default: by its size)"
        ),
    ]
    as_of = _build_parent_parser(
        "--as-of",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="UTC run time (default: now)",
    )
    target = _build_parent_parser(
        "--to", required=True, metavar="DIR", help="folder to write to"
    )
    ids = ArgumentParser(add_help=False)
    one_type = ids.add_argument_group(
        "ids (default: the table refresh_requests)"
    ).add_mutually_exclusive_group()
    for id_type in ID_TYPES:
        one_type.add_argument(f"--{id_type.replace('_', '-')}", nargs="+", metavar="ID")
    streaming = [
        _build_parent_parser(
            "--stream",
            metavar="DIR",
            help="folder to follow (default: its table in the input folder)",
        ),
        _build_parent_parser(
            "--progress",
            required=True,
            metavar="DIR",
            help="folder in which the stream keeps its progress",
        ),
        _build_parent_parser(
            "--interval",
            help="keep running at this pace, such as '1 minute' (default: stop when caught up)",
        ),
        _build_parent_parser(
            "--max-files", type=int, help="most new files per micro-batch"
        ),
    ]
    connection = {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON file with url, properties and table_names",
    }
    on_error = _build_parent_parser(
        "--on-error", type=OnError, choices=list(OnError), default=OnError.STOP
    )
    per_transaction = _build_parent_parser(
        "--per-transaction", type=int, metavar="N", help="most triggers to try at once"
    )
    feed = {
        "action": "store_true",
        "help": "publish the rows that each trigger inserts and tombstones",
    }
    home = ArgumentParser(add_help=False)
    one_home = home.add_mutually_exclusive_group()
    one_home.add_argument("--database", **connection)
    one_home.add_argument("--feed", **feed)

    def formats(*choices: str) -> list[ArgumentParser]:
        meaning = "Parquet batches, a Parquet table of JSON events, or one JSON event per file"
        return [
            _build_parent_parser(
                "--format", choices=choices, default=choices[0], help=meaning
            ),
            _build_parent_parser(
                "--record-key",
                default=RECORD_KEY,
                metavar="KEY",
                help="key of a record's fields in an event",
            ),
        ]

    commands: dict[Command, list[ArgumentParser]] = {
        _rebuild: [*folders, as_of],
        _reconcile: [*folders, as_of],
        _refresh: [*folders, as_of, ids, _build_parent_parser("--feed", **feed)],
        _refresh_database: [
            source,
            as_of,
            ids,
            _build_parent_parser("--database", required=True, **connection),
            per_transaction,
        ],
        _consume: [
            *folders,
            as_of,
            *streaming,
            *formats("batches", "events", "json"),
            on_error,
            home,
            per_transaction,
        ],
        _ingest: [*folders, *streaming, *formats("events", "json")],
        _follow: [
            _build_parent_parser("job", choices=STREAM_JOBS),
            *folders,
            *streaming,
        ],
        _load_late: folders,
        _restate: [*folders, as_of],
        _apply_edits: [*folders, as_of],
        _retract: [
            *folders,
            as_of,
            _build_parent_parser(
                "--import-id", type=int, nargs="+", help="default: the failed ones"
            ),
        ],
        _index: folders,
        _queue: [*folders, as_of, ids, target],
        _backfill: [*folders, as_of, target],
        _resend: [*folders, as_of, target],
        _export: [*folders, target],
        _snapshot: [*folders, _build_parent_parser("--database", **connection)],
        _validate: folders,
        _repair: folders,
        _complete_calendar: folders,
        _rebuild_conflicts: folders,
        _query: [
            _build_parent_parser("name", choices=named_queries(), metavar="NAME"),
            source,
            _build_parent_parser("--to", metavar="DIR"),
        ],
    }
    parser = ArgumentParser(
        prog="adtally", description="Keeps a daily ad-delivery report current."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in commands.items():
        name = command.__name__.strip("_").replace("_", "-")
        subcommand = subcommands.add_parser(
            name, parents=arguments, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
    subcommands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query in sorted(named_queries().items()):
            print(f"{name:30} {inspect.getdoc(query)}")
        return 0
    try:
        result = args.command(build_session(), args)
    except SchemaError as error:
        print(f"adtally: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(truncate=40)
    return 0
